"""General-purpose SQL expression builders that take and return SQL strings."""

from collections.abc import Iterable


def is_number(value: str) -> str:
    """Check that the value is neither null nor NaN."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def is_finite(value: str) -> str:
    """Check that the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def all_finite(values: Iterable[str]) -> str:
    """Check that no value is null, NaN or infinite."""
    return " AND ".join(map(is_finite, values))


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def is_finite_array(array_expr: str) -> str:
    """Check that all elements are finite. ``array_contains`` returns false only for arrays without nulls."""
    min_max_finite = all_finite(
        [f"array_min({array_expr})", f"array_max({array_expr})"]
    )
    return (
        f"(array_contains({array_expr}, double('nan')) <=> false AND {min_max_finite})"
    )


def array_sum(array_expr: str) -> str:
    """Sum the elements of an array from left to right."""
    return f"aggregate({array_expr}, 0D, (total, item) -> total + item)"


def ratio_or_zero(dividend: str, divisor: str) -> str:
    """Divide two expressions, returning 0 when the divisor is zero or null."""
    return f"IF(({divisor}) != 0, ({dividend}) / ({divisor}), 0D)"


def floor_div(dividend: str, divisor: int) -> str:
    """Perform integer floor division, exact over the full 64-bit range."""
    return f"({dividend} DIV {divisor} - IF({dividend} % {divisor} < 0, 1, 0))"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int({floor_div(f'unix_seconds({timestamp})', 24 * 60 * 60)}))"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap a select expression in a generator so the optimizer cannot inline it into downstream filters."""
    return f"explode(array({value}))"


def columns_to_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array, in order. Inverse of `array_to_columns`."""
    return f"array({', '.join(f'`{column}`' for column in columns)})"


def column_names_array(names: Iterable[str]) -> str:
    """Build an array of column names as string literals."""
    return f"array({', '.join(map(repr, names))})"


def array_to_columns(array_expr: str, names: Iterable[str]) -> list[str]:
    """Return select expressions that expand an array into one column per element."""
    return [
        f"get({array_expr}, {index}) AS `{name}`" for index, name in enumerate(names)
    ]


def numbered_columns(prefix: str, count: int) -> list[str]:
    """Generate sequential column names such as ``f0``, ``f1`` and so on."""
    return [f"{prefix}{index}" for index in range(count)]


def array_argmax(array_expr: str) -> str:
    """Return the zero-based position of the largest element as a class index (double). Ties go to the lowest."""
    return f"double(array_position({array_expr}, array_max({array_expr})) - 1)"
