"""Column names, column orders and the declared schemas of all input tables."""

MFCC_COLUMNS = [f"mfcc{index}" for index in range(1, 14)]

# The 22 descriptors of a clip, in the order of the feature table.
DESCRIPTORS = [
    "tempo",
    "spectral_centroid",
    "zero_crossing_rate",
    "rmse",
    "bandwidth",
    "chroma",
    "beat_strength",
    "tempo_variation",
    "onset_density",
    *MFCC_COLUMNS,
]

# The 27 model inputs, in the order of the input vector.
MODEL_INPUTS = [
    "tempo",
    "spectral_centroid",
    "zero_crossing_rate",
    "rmse",
    "bandwidth",
    "chroma",
    "mfcc_energy",
    "rhythmic_complexity",
    "harmonic_density",
    "brightness_score",
    "percussive_ratio",
    *MFCC_COLUMNS,
    "beat_strength",
    "tempo_variation",
    "onset_density",
]
INPUT_WIDTH = len(MODEL_INPUTS)

NAME_COLUMNS = ["filename", "genre"]
FEATURE_COLUMNS = [*NAME_COLUMNS, *DESCRIPTORS]

# Maps each time-averaged descriptor to its frame-level source column.
FRAME_MEANS = {
    "spectral_centroid": "spectral_centroid",
    "bandwidth": "bandwidth",
    "zero_crossing_rate": "zero_crossing_rate",
    "rmse": "rms",
    "beat_strength": "onset_strength",
}
FRAME_MEASURES = list(FRAME_MEANS.values())


def double_columns_ddl(names: list[str]) -> str:
    """Build a DDL string that declares each name as a double column."""
    return ", ".join(f"`{name}` double" for name in names)


FEATURE_SCHEMA = f"filename string, genre string, {double_columns_ddl(DESCRIPTORS)}"

TABLE_SCHEMAS = {
    "audio_files": "path string, modification_time timestamp, length bigint, content binary",
    "audio_uploads": "upload_id bigint, path string, modification_time timestamp, content binary",
    "clip_frames": (
        f"clip_id string, frame_no bigint, {double_columns_ddl(FRAME_MEASURES)}, chroma array<double>, mfcc array<double>"
    ),
    "clip_features": FEATURE_SCHEMA,
    "feature_csv_lines": "source_file string, line_no bigint, line string",
    "training_features": "row_id bigint, features array<double>",
    "training_labels": "row_id bigint, label double",
    "prediction_log": (
        "clip_id string, model string, task string, label double, prediction double, "
        "probability array<double>, scored_at timestamp"
    ),
    "label_names": "task string, label double, class_name string",
    "network_weights": "tensor string, shape array<int>, weights array<double>",
}
