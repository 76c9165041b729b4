"""Strict parsers for number, date and JSON strings. Invalid input returns null and never raises."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, get, size, transform, when

# Spark's casts alone would also accept NaN, inf, 12d and dates such as 2023-1.
_NUMBER_PATTERN = r"r'^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z'"
_DATE_PREFIX_PATTERN = r"r'^(?!0000)\d{4}-\d{2}-\d{2}'"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def to_number(text: str) -> Column:
    """Parse a finite decimal or scientific literal as a double, allowing surrounding spaces."""
    return expr(number_sql(text))


def number_sql(text: str) -> str:
    """Return ``to_number`` as SQL, for use inside a larger expression."""
    value = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({value}) <= {sys.float_info.max}"
    return f"IF({is_finite} AND {text} RLIKE {_NUMBER_PATTERN}, {value}, NULL)"


def to_long(text: str) -> Column:
    """Parse an integer-valued literal (``12``, ``12.0``, ``1.2e1``) as an exact 64-bit integer.

    A value is treated as an integer if rounding it preserves all its significant digits.
    """
    value = f"try_cast(try_cast({text} AS DECIMAL(20, 0)) AS BIGINT)"
    digits = _significant_digits_sql(text)
    return expr(
        f"""CASE WHEN {text} NOT RLIKE {_NUMBER_PATTERN} THEN NULL
                 WHEN {digits} = '' THEN 0
                 WHEN abs(try_cast({text} AS DOUBLE)) NOT BETWEEN 1 AND 1e19 THEN NULL
                 WHEN {digits} = {_significant_digits_sql(f"string({value})")} THEN {value} END"""
    )


def _significant_digits_sql(literal: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({literal}, '[eE].*|[^0-9]', ''))"


def to_period_end(text: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from the start of a label, ignoring any suffix."""
    return expr(period_end_sql(text))


def period_end_sql(text: str) -> str:
    """Return ``to_period_end`` as SQL, for use inside a larger expression."""
    label = f"string({text})"
    return f"IF({label} RLIKE {_DATE_PREFIX_PATTERN}, try_cast(left({label}, 10) AS DATE), NULL)"


def blank_to_null(text: str) -> Column:
    """Convert empty strings to null."""
    return expr(f"nullif({text}, '')")


def to_json_object(text: str, data_type: str) -> Column:
    """Parse text that is exactly one well-formed JSON object as a map or struct of ``data_type``.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the input as
    ``[text, null]`` forces the parser to consume all of it. Input containing a closing bracket
    could end that array early, so it is also parsed with its MD5 hash appended as a sentinel,
    which the input itself cannot contain.
    """
    with_sentinel = (
        f"""from_json(concat('[', {text}, ',"', md5({text}), '"]'), 'array<string>')"""
    )
    is_wrapper_intact = expr(
        f"NOT contains({text}, ']') OR get({with_sentinel}, 1) = md5({text})"
    )
    parsed = from_json(
        expr(f"""concat('{{"items":[', {text}, ',null]}}')"""),
        f"items array<{data_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(wrapper: Column) -> Column:
        items = wrapper["items"]
        is_valid = (
            wrapper["damage"].isNull() & (size(items) == 2) & get(items, 1).isNull()
        )
        return when(is_valid & is_wrapper_intact, items[0])

    return transform(array(parsed), extract_object)[0]


def is_json_object(text: str) -> Column:
    """Check whether text is exactly one well-formed JSON object, without retaining its fields."""
    return to_json_object(text, "struct<unused: string>").isNotNull()
