"""SQL expression builders for strict CSV validation and parsing.

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1f``, so it cannot
reliably detect malformed lines. These patterns reject such input.
"""

FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan|-?inf))"
)


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def is_valid_record(line: str, n_text: int, n_numeric: int) -> str:
    """Check whether a line has ``n_text`` fields of any type followed by ``n_numeric`` numeric or empty fields."""
    return matches(
        line,
        ",".join([FIELD_PATTERN] * n_text)
        + f'(?:,(?:"{NUMBER_PATTERN}?+"|{NUMBER_PATTERN}?+)){{{n_numeric}}}',
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    unquoted = """IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {matches(line, f'{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+')}
            THEN transform(regexp_extract_all(concat({line}, ','), r'({FIELD_PATTERN}),'), field -> {unquoted})
        END"""
