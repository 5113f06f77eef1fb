"""Tests that compare reports on small inputs with hand-computed results."""

from math import log, sqrt

import pytest

from tests.helpers import INF, NAN, append_parquet_file, at
from timbrel.queries import evaluation, frames

# Frames 0 to 129 fall within the first three seconds.
FRAMES = [
    ("a/x.wav", 0, 100.0, 10.0, 0.1, 0.2, 1.0, [1.0, 0.0], [1.0, 10.0]),
    ("a/x.wav", 0, 100.0, 10.0, 0.1, 0.2, 1.0, [1.0, 0.0], [1.0, 10.0]),
    ("a/x.wav", 129, 300.0, NAN, None, 0.4, 3.0, [0.8, NAN], [3.0]),
    ("a/x.wav", 130, 800.0, 40.0, INF, 0.9, 8.0, None, [8.0, None]),
]
CLASS_NAME_ROWS = [("genre", 0, "blues"), ("genre", 1, "jazz"), ("genre", 2, "rock")]
PREDICTIONS = [
    ("c1", "A", "genre", 0, 1, [0.25, 0.75, 0.0], at(0)),
    ("c1", "A", "genre", 0, 0, [0.5, 0.25, 0.25], at(1)),
    ("c2", "A", "genre", 1, 2, [0.0, 0.0, 1.0], at(0)),
    ("c3", "A", "genre", 1, 0, None, at(0)),
    ("c4", "A", "genre", 1, 1, [0.0, 1.0, 0.0], at(0)),
    ("c1", "B", "genre", 0, 0, [1.0], at(0)),
    ("c2", "B", "genre", 1, 1, [1.0], at(0)),
    ("c3", "B", "genre", 1, None, None, at(0)),
    *[
        (f"p{n}", "D", "disco", 1, None, [1 - score, score], at(0))
        for n, score in enumerate([0.75, 0.5])
    ],
    *[
        (f"n{n}", "D", "disco", 0, None, [1 - score, score], at(0))
        for n, score in enumerate([0.5, 0.25, 0.625])
    ],
]
EXPECTED = {
    frames.pool_frames: [
        (
            "a/x.wav",
            3,
            400,
            25,
            0.1,
            0.5,
            4,
            sqrt((9 + 1 + 16) / 3),
            0.6,
            4,
            10,
            *[None] * 11,
        )
    ],
    frames.pool_frame_segments: [
        ("a/x.wav", 0, 2, 200, 10, 0.1, 0.3, 2, 1),
        ("a/x.wav", 1, 1, 800, 40, None, 0.9, 8, 0),
    ],
    # Both models have predictions for c1 and c2. For c1, A's latest prediction is used.
    evaluation.model_agreement: [("genre", "A", "B", 2, 1, 1, 0, 1, 0)],
    # 0.75 ranks above all three negatives; 0.5 ranks above one and ties with one.
    evaluation.detector_roc_auc: [("D", 2, 3, (3 + 1.5) / 6)],
    evaluation.model_log_loss: [
        ("A", "genre", 4, log(4 * 2 * 1e7) / 4, 1),
        ("B", "genre", 1, 0, 0),
        ("D", "disco", 5, -log(0.75 * 0.5 * 0.5 * 0.75 * 0.375) / 5, 0),
    ],
    # A misclassifies jazz once as blues and once as rock. Ties go to the lower label, also among B's perfect classes.
    evaluation.weakest_genre: [
        ("A", "jazz", 3, 1 / 3, "blues", 1),
        ("B", "blues", 1, 1, None, 0),
    ],
    evaluation.class_report: [
        ("A", "genre", 0, "blues", 2, 2, 1, 0.5, 0.5, 0.5),
        ("A", "genre", 1, "jazz", 3, 2, 1, 0.5, 1 / 3, 0.4),
        ("A", "genre", 2, "rock", 0, 1, 0, 0, 0, 0),
        ("B", "genre", 0, "blues", 1, 1, 1, 1, 1, 1),
        ("B", "genre", 1, "jazz", 1, 1, 1, 1, 1, 1),
        ("B", "genre", 2, "rock", 0, 0, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    for table, rows in {
        "clip_frames": FRAMES,
        "label_names": CLASS_NAME_ROWS,
        "prediction_log": PREDICTIONS,
    }.items():
        append_parquet_file(base_dir, table, rows)
    return str(base_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_hand_computed_result(spark, data_dir, query):
    assert sorted(map(tuple, query(spark, data_dir).collect())) == [
        pytest.approx(row) for row in EXPECTED[query]
    ]
