"""DuckDB SQL for the queries on stored frames."""

from timbrel.schema import FRAME_MEANS, MFCC_COLUMNS

DISTINCT_FRAMES = "(SELECT DISTINCT ON (clip_id, frame_no) * FROM clip_frames)"

POOLED_MEASURES = ", ".join(
    [
        *(
            f"avg({measure}) FILTER (isfinite({measure})) AS {name}"
            for name, measure in FRAME_MEANS.items()
        ),
        "stddev_pop(onset_strength) FILTER (isfinite(onset_strength)) AS onset_spread",
    ]
)

POOLED_MFCC = ", ".join(
    f"avg(mfcc[{index}]) FILTER (isfinite(mfcc[{index}])) AS {name}"
    for index, name in enumerate(MFCC_COLUMNS, 1)
)

POOL_FRAMES = f"""
    SELECT clip_id, count(*) AS n_frames, {POOLED_MEASURES},
           list_avg(list_filter(flatten(list(chroma)), lambda x: isfinite(x))) AS chroma, {POOLED_MFCC}
    FROM {DISTINCT_FRAMES}
    GROUP BY clip_id"""

POOL_FRAME_SEGMENTS = f"""
    SELECT clip_id, ((sample - (sample % 66150 + 66150) % 66150) // 66150)::BIGINT AS segment,
           count(*) AS n_frames, {POOLED_MEASURES}
    FROM (SELECT *, frame_no::HUGEINT * 512 AS sample FROM {DISTINCT_FRAMES})
    GROUP BY clip_id, segment"""

FRAME_ONSETS = """
    WITH present AS (
        SELECT DISTINCT clip_id, frame_no::HUGEINT AS t, onset_strength AS v
        FROM clip_frames WHERE isfinite(onset_strength)
    ), scaled AS (
        SELECT clip_id, t, (v - min(v) OVER clip) / (max(v) OVER clip - min(v) OVER clip) AS x
        FROM present
        WINDOW clip AS (PARTITION BY clip_id)
        QUALIFY max(v) OVER clip > min(v) OVER clip
    ), candidates AS (
        SELECT clip_id, t
        FROM scaled
        WINDOW clip AS (PARTITION BY clip_id ORDER BY t)
        QUALIFY x >= max(x) OVER (clip RANGE 1 PRECEDING)
            AND x >= avg(x) OVER (clip RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING) + 0.07
    ), onsets AS (
        SELECT clip_id, t
        FROM (SELECT *, t - row_number() OVER (PARTITION BY clip_id ORDER BY t) AS run FROM candidates)
        QUALIFY row_number() OVER (PARTITION BY clip_id, run ORDER BY t) % 2 = 1
    )
    SELECT clip_id, t::BIGINT AS frame_no, row_number() OVER (PARTITION BY clip_id ORDER BY t) AS onset_no,
           t::DOUBLE * 512 / 22050 AS time_s
    FROM onsets"""
