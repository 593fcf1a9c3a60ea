"""SQL expressions for parsing raw CSV records into typed values.

Spark's CSV reader binds columns by position, supports only one null token and does not distinguish
records with too few fields from those with too many. Releases need different behaviour in all three
cases, so records are parsed with built-in expressions instead. Each function takes and returns a
SQL expression string, so they can be composed.
"""

from __future__ import annotations

from collections.abc import Sequence

# Tokens that the source systems use to represent null.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:{_OPEN_QUOTE}"?)?+[^,]*+)'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_QUOTE}\z'
_ENCLOSING_QUOTES = r'\A"((?:[^"]++|"")*+)"?'


def split_fields(record: str) -> str:
    """Split a record into unquoted fields. Commas inside quotes are not treated as delimiters."""
    fields = f"regexp_extract_all(concat(',', {record}), r'{_FIELD_AFTER_COMMA}', 1)"
    return f"""IF(contains({record}, '"'), transform({fields}, field -> {_unquote("field")}), split({record}, ','))"""


def ends_in_quotes(line: str) -> str:
    """Check whether a record's first line ends inside a quoted field, making it a multiline record."""
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_ENDS_IN_QUOTES}')"""


def is_null_marker(cell: str, null_markers: Sequence[str]) -> str:
    return (
        f"{cell} IN ({', '.join(map(_to_sql_literal, null_markers))})"
        if null_markers
        else "false"
    )


def is_missing(cell: str, null_markers: Sequence[str]) -> str:
    return f"({cell} IS NULL OR {is_null_marker(cell, ('', *null_markers))})"


def to_text(cell: str, null_markers: Sequence[str]) -> str:
    return f"IF({is_missing(cell, null_markers)}, NULL, {cell})"


def to_number(cell: str) -> str:
    """Parse a decimal string as a bigint, rounding half to even. Invalid input or overflow yields null.

    After the first decimal place, rounding only depends on whether any digit is non-zero, so the
    fraction can be reduced to two digits without changing the result.
    """
    shortened = rf"regexp_replace({cell}, r'(\.[0-9])0*+([1-9]?)[0-9]*+', '$1$2')"
    return rf"""
        CASE WHEN {cell} RLIKE r'\A-?[0-9]++\z' THEN try_cast({cell} AS BIGINT)
             WHEN {cell} RLIKE r'\A-?[0-9]++\.[0-9]++\z' THEN {to_integral(f"try_cast({shortened} AS DECIMAL(38, 2))")}
        END"""


def to_integral(value: str) -> str:
    """Round half to even and cast to bigint, so that the value is formatted without decimals."""
    return f"try_cast(bround({value}) AS BIGINT)"


def to_flag(cell: str) -> str:
    return f"CASE WHEN lower({cell}) IN ('0', 'false') THEN false WHEN lower({cell}) IN ('1', 'true') THEN true END"


def to_type(cell: str, spark_type: str, null_markers: Sequence[str] = ()) -> str:
    """Cast a cell to bigint, boolean or string. Missing or invalid values become null."""
    if spark_type == "string":
        return to_text(cell, null_markers)
    return {"bigint": to_number, "boolean": to_flag}[spark_type](cell)


def _unquote(field: str) -> str:
    quoted_content = f"regexp_extract({field}, r'{_ENCLOSING_QUOTES}', 1)"
    suffix = f"regexp_replace({field}, r'{_ENCLOSING_QUOTES}', '')"
    return f"""IF(startswith({field}, '"'), concat(replace({quoted_content}, '""', '"'), {suffix}), {field})"""


def _to_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
