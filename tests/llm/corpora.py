"""Small test corpora. All text is synthetic."""

import random

from timbrel.runtime import create_local_dataframe


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def make_text(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(original_words: list[str], n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    edited_words = list(original_words)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(6)}"
    return " ".join(edited_words)


def documents(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


LONG_TEXT = "\n".join(make_text(1000 + line, 50) for line in range(4000))
# Covers null and empty texts, a duplicate row, an id with two texts, null ids, and a duplicated very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "b"),
    (4, make_text(4, 100), "a"),
    (4, make_text(4, 100), "a"),
    (5, make_text(5, 100), None),
    (5, make_text(6, 100), "b"),
    (None, make_text(5, 100), "b"),
    (None, None, None),
    (7, LONG_TEXT, "a"),
    (8, LONG_TEXT, "b"),
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "size",
    "spans",
    "removed",
    "digest",
    "draw",
    "copies",
    "bloom_key",
    "a.b",
]


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    df = create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_empty_documents(spark):
    return make_edge_case_documents(spark, [])


def values(df, *exprs: str) -> list[tuple]:
    """Evaluate SQL expressions and collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.selectExpr(*exprs).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_extra_columns_preserved(df) -> None:
    assert set(values(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
