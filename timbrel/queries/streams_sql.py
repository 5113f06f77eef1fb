"""DuckDB SQL for the final results of the streaming queries."""

from timbrel.queries.evaluation_sql import IS_EVALUABLE
from timbrel.queries.features_sql import GENRE_PROFILE
from timbrel.queries.frames_sql import DISTINCT_FRAMES, POOLED_MEASURES
from timbrel.queries.network_sql import SCORED_VECTORS

STREAM_GENRE_PROFILE = GENRE_PROFILE

STREAM_POOL_FRAMES = f"""
    SELECT clip_id, count(*) AS n_frames, max(frame_no) AS last_frame_no, {POOLED_MEASURES}
    FROM {DISTINCT_FRAMES}
    GROUP BY clip_id"""

STREAM_NETWORK_SCORE = f"SELECT row_id, prediction, predicted_genre, list_max(p) AS confidence FROM ({SCORED_VECTORS})"

STREAM_DAILY_ACCURACY = f"""
    SELECT model, task, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n_logged,
           count(*) FILTER ({IS_EVALUABLE}) AS n_rows, count(*) FILTER ({IS_EVALUABLE} AND label = prediction) AS n_correct,
           n_correct / nullif(n_rows, 0) AS accuracy
    FROM prediction_log
    GROUP BY model, task, day"""
