"""Small tables of edge-case rows for tests. All data, including the malformed CSV lines, is synthetic."""

import numpy as np

from tests.helpers import INF, NAN, append_parquet_file, at, feature_row, read_rows
from timbrel.schema import FEATURE_COLUMNS, MFCC_COLUMNS

LONG_MAX = 2**63 - 1


def clip_features():
    genres = [
        "rock",
        "disco",
        "Disco",
        "disco ",
        "\uff5e",
        "\U0001f3b5",
        "forró",
        "forro\u0301",
        "",
    ]
    filenames = [
        " padded ",
        'say "hi", ok',
        "back\\slash\\",
        '\\"',
        "#note",
        '"',
        "NaN",
        "",
    ]
    filenames += ["two\nlines", "dos\r\nline", "old\rmac", "\t", "a\0b", "\ufeffmark"]
    return [
        *(
            feature_row(index, genres[index % len(genres)], rmse=0.1)
            for index in range(45)
        ),
        *(feature_row(50, filename=filename, rmse=0.1) for filename in filenames),
        *[feature_row(60, rmse=0.1)] * 30,
        feature_row(61, "lonely", rmse=0.1),
        feature_row(62, "endless", tempo=INF),
        feature_row(63, "disco", mfcc1=INF, mfcc2=-INF),
        feature_row(64, "Disco", zero_crossing_rate=-INF),
        feature_row(65, bandwidth=0.0, rmse=0.1),
        feature_row(66, bandwidth=-0.0, rmse=0.1),
        feature_row(67, rmse=0.1, **dict.fromkeys(MFCC_COLUMNS, 0.0)),
        feature_row(68, rmse=0.1, chroma=5e-324, tempo=0.1 + 0.2),
        feature_row(69, None),
        feature_row(70, filename=None, tempo=1.7976931348623157e308),
        feature_row(71, tempo=None),
        feature_row(72, tempo=NAN, mfcc13=None),
        feature_row(73, chroma=NAN, bandwidth=INF),
        {},
        {},
    ]


def feature_csv_lines():
    def make_line(tempo="120", filename="a.wav", genre="rock", last_field="1"):
        return ",".join([filename, genre, tempo, *["2"] * 20, last_field])

    header = ",".join(FEATURE_COLUMNS)
    valid_numbers = [
        "+1",
        "-.5",
        "7.",
        "1e3",
        "2E-2",
        "1e999",
        "NaN",
        "nAn",
        "inf",
        "-INF",
        "",
        '""',
        '"3.5"',
        "-0",
        "007",
    ]
    invalid_numbers = ["n/a", "[1.5]", '"1,5"', " 1", "1 ", "1f", "1d", "0x10"]
    invalid_numbers += ["+inf", "-nan", "Infinity", ".", "e5", "1e", "\u0663", '""""']
    filenames = ['"a,b"', '"say ""hi"""', '""', "", " padded ", '""""', "夜 \U0001f3b5"]
    filenames += ["x" * 50_000, '"' + '""' * 20_000 + '"']
    malformed_filenames = ['a"b', '"open', '"shut"after', ' "late"', "one,more"]
    files = {
        "mixed.csv": [
            header,
            *map(make_line, valid_numbers + invalid_numbers),
            *(
                make_line(filename=filename)
                for filename in filenames + malformed_filenames
            ),
            make_line(genre=""),
            make_line(last_field=""),
            make_line(last_field="1\r"),
            make_line(last_field="1\n"),
            make_line("x", last_field="y"),
            header,
            "",
            " ",
            "," * 23,
            "," * 22,
        ],
        "whole.csv": [header, make_line("120"), make_line("-7"), make_line("120")],
        "header_only.csv": [header],
        "headless.csv": [make_line("1.5"), make_line("2")],
    }
    return [
        (csv_name, line_no, text)
        for csv_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def clip_frames():
    rng = np.random.default_rng(5)

    def make_frame(clip_id, frame_no, onset_strength):
        return (
            clip_id,
            frame_no,
            *rng.random(4),
            onset_strength,
            rng.random(12),
            rng.random(13),
        )

    frame_nos = [
        *range(-30, 30),
        *range(2040, 2060),
        *range(4090, 4200, 3),
        *range(LONG_MAX - 20, LONG_MAX + 1),
        -LONG_MAX - 1,
    ]
    frames_with_gaps = [
        make_frame("jazz/gappy.wav", frame_no, rng.exponential())
        for frame_no in frame_nos
    ]
    return [
        *frames_with_gaps[::-1],
        *frames_with_gaps[::4],
        *[frames_with_gaps[7]] * 200,
        *(make_frame("pop/flat.wav", frame_no, 0.25) for frame_no in range(20)),
        *(make_frame("pop/silent.wav", frame_no, 0.0) for frame_no in range(20)),
        *(
            make_frame("pop/level.wav", frame_no * 5000, 1e6 + rng.random())
            for frame_no in range(9)
        ),
        *(
            make_frame("pop/holes.wav", frame_no, value)
            for frame_no, value in enumerate([1.0, NAN, 3.0, None, INF, -2.0, 0.5, 4.0])
        ),
        make_frame("pop/One.wav", 0, 2.0),
        ("pop/one.wav", 0),
        *[make_frame("pop/\0a.wav", 0, 1.0), make_frame("pop/\0b.wav", 0, 2.0)] * 3,
        ("pop/short.wav", 0, NAN, INF, None, 0.5, None, [0.5, None, NAN], [1.0, INF]),
        ("pop/short.wav", 1, 3.0, -INF, None, 0.25, NAN, [], [None, 2.0, 3.0]),
    ]


def make_training_tables():
    rng = np.random.default_rng(6)

    def make_vector(**overrides):
        return [
            overrides.get(f"at{index}", 0.1 if index == 5 else rng.normal())
            for index in range(27)
        ]

    invalid_vectors = [None, [], make_vector()[:26], [*make_vector(), 1.0]]
    invalid_vectors += [
        make_vector(at3=None),
        make_vector(at0=NAN),
        make_vector(at26=-INF),
        [None] * 27,
    ]
    label_cases = [[], [None], [NAN], [-1.0], [2.5], [10.0], [INF]]
    label_cases += [
        [NAN, NAN],
        [NAN, None],
        [1.0, 2.0],
        [1.0, None],
        [3.0] * 40,
        [0.0, -0.0],
    ]
    features = [
        *((row_id, make_vector()) for row_id in range(40)),
        *enumerate(invalid_vectors, 100),
        *((row_id, make_vector()) for row_id in range(200, 200 + len(label_cases))),
        (LONG_MAX, make_vector(at1=1e6)),
        (-5, None),
    ]
    labels = [
        *(
            (row_id, row_id % 4 * 2.0)
            for row_id in [
                *range(40),
                *range(100, 100 + len(invalid_vectors)),
                LONG_MAX,
            ]
        ),
        *(
            (row_id, label)
            for row_id, row_labels in enumerate(label_cases, 200)
            for label in row_labels
        ),
        (999, 1.0),
        (999, 2.0),
    ]
    return features, labels


def prediction_log():
    rng = np.random.default_rng(7)

    def make_prediction_row(model, task, n_classes):
        label, prediction = map(float, rng.integers(n_classes, size=2))
        probability = rng.random(n_classes).round(1)
        hour = int(rng.integers(-30, 30))
        return (
            f"rock/{rng.integers(12)}.wav",
            model,
            task,
            label,
            prediction,
            probability,
            at(hour),
        )

    valid_rows = [
        make_prediction_row(model, "genre", 4)
        for model in ("a", "B", "\uff5e", "\U0001f3b5")
        for _ in range(25)
    ]
    valid_rows += [
        make_prediction_row(model, "disco", 2)
        for model in ("a", "c")
        for _ in range(25)
    ]
    edge_cases = [
        (None, 1.0, [0.5, 0.5]),
        (1.0, None, [0.5, 0.5]),
        (NAN, NAN, [0.5, 0.5]),
        (1.0, 1.0, None),
        (1.0, 0.0, [1.0]),
        (1.0, 0.0, [1.0, None]),
        (1.0, 0.0, [1.0, NAN]),
        (0.0, 0.0, [1.5, -0.5]),
        (-0.0, -0.0, [0.0, -0.0]),
        (-1.0, 12.0, [0.5, 0.5]),
        (0.5, 1.0, [0.5, 0.5]),
        (INF, 1e300, [0.5, 0.5]),
    ]
    return [
        *valid_rows,
        *[valid_rows[0]] * 60,
        *(
            (f"pop/{index % 3}.wav", "a", task, *row, at(24))
            for index, row in enumerate(edge_cases)
            for task in ("genre", "disco")
        ),
        ("pop/0.wav", "flawless", "genre", 2.0, 2.0, None, at(0)),
        ("pop/0.wav", "one_sided", "disco", 1.0, 1.0, [0.1, 0.9], at(0)),
        ("pop/0.wav", "mute", "genre", None, None, None, at(-600_000.5)),
        ("pop/0.wav", "a", "Genre", 0.0, 0.0, [1.0], at(0)),
    ]


def write_edge_case_tables(data_dir, static_tables_dir) -> str:
    features, labels = make_training_tables()
    tables = {
        "audio_files": [
            (path, at(0), 0, b"")
            for path in (
                "a/b.wav",
                "/b.wav",
                "a/.wav",
                "b.wav",
                "a/b/c.wav",
                "a/b.WAV",
                "a/b.wav\n",
                "a\n/_b.wav",
            )
        ],
        "clip_features": clip_features(),
        "feature_csv_lines": feature_csv_lines(),
        "clip_frames": clip_frames(),
        "training_features": features,
        "training_labels": labels,
        "prediction_log": prediction_log(),
        "label_names": read_rows(static_tables_dir, "label_names"),
        "network_weights": read_rows(static_tables_dir, "network_weights"),
    }
    for table, rows in tables.items():
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])
    return str(data_dir)
