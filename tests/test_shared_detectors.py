"""Tests for fitting multiple detectors on the same training data."""

from collections import Counter

from pyspark.ml import Estimator

from tests.helpers import assert_rows_equal, core_count, feature_row, create_dataframe
from timbrel.models.boosting import BoostingParams, fit_detector, fit_detectors
from timbrel.models.dataset import Dataset, held_for_fitting
from timbrel.models.tuning import max_concurrent_fits


def test_detectors_share_one_scaler_and_match_independent_fits(spark, monkeypatch):
    genres = ["rock", "jazz", "disco"]
    params = BoostingParams(2)
    clips = [
        feature_row(n, genre=genres[n % 3], tempo=60.0 + n % 17 + 9 * (n % 3))
        for n in range(90)
    ]
    fit_calls, original_fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda self, df: fit_calls.append(type(self).__name__)
        or original_fit(self, df),
    )
    with held_for_fitting(
        Dataset(create_dataframe(spark, "clip_features", clips)).rows
    ) as train_df:
        detectors = fit_detectors(train_df, genres[:2], params)
        assert Counter(fit_calls) == {"BoostedClassifier": 2, "StandardScaler": 1}
        for target, detector in detectors.items():
            scored_dfs = (
                model.transform(train_df)
                for model in (detector, fit_detector(train_df, target, params))
            )
            assert_rows_equal(
                *(
                    df.select("filename", "predicted_genre", "confidence")
                    for df in scored_dfs
                )
            )


def test_max_concurrent_fits_decreases_with_row_count(spark):
    with core_count(spark, 4):
        assert [
            max_concurrent_fits(spark.range(n))
            for n in (0, 400_000, 800_000, 9_000_000)
        ] == [10, 10, 5, 2]
