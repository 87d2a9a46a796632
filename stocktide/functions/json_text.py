"""Strict JSON decoding and lossless JSON encoding."""

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from stocktide.functions.columns import any_of, as_column, pushdown_barrier

_ESCAPED_ASCII = r"\u00"

_SENTINEL = f"_{secrets.token_hex(8)}"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def strip_json_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing JSON whitespace."""
    return btrim(text, lit(" \t\r\n"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    text = as_column(text)
    return ~text.startswith("{") & ~text.rlike(r"(?U)\S")


def may_contain_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Cheaply prefilter unparsed JSON for the ASCII ``keywords``. Allows false positives but no false negatives."""
    text = as_column(text)
    return any_of(text.contains(substring) for substring in (*keywords, _ESCAPED_ASCII))


def parse_json(text: Column | str, schema: StructType) -> Column:
    """Parse text as exactly one JSON object. Extract the result with ``parsed_object``.

    ``from_json`` stops at the end of the first object and ignores trailing content, such as a second event
    concatenated by a crashed writer. To validate the whole input in one pass, it is wrapped in an array and
    followed by a sentinel element. The array and the sentinel use a random field name, so the input cannot
    close the array early and forge either of them.
    """
    element_schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("flawed", "string")
    )
    normalized = _with_numbers_quoted(try_validate_utf8(text), schema)
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), normalized, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return pushdown_barrier(from_json(wrapped, envelope_schema, _READ_OPTIONS))


def _with_numbers_quoted(text: Column, schema: StructType) -> Column:
    """Quote decimal and exponent literals in string fields so Spark does not reformat them (``1.50`` to ``1.5``)."""
    name_pattern = "|".join(
        re.escape(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    )
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    pattern = rf':(?=\s*+(?:-?\d++[.eE]|-0)[-+.\deE]*+\s*+[,}}])(?<="(?:{name_pattern})"\s{{0,16}}:)(\s*)({number_pattern})'
    return regexp_replace(text, pattern, ':$1"$2"')


def parsed_object(parsed: Column | str) -> Column:
    """Return the parsed struct with mistyped fields set to null, or null if the input was not a JSON object."""
    elements = as_column(parsed)[_SENTINEL]
    return when(
        (size(elements) == 2) & get(elements, 1)[_SENTINEL],
        get(elements, 0).dropFields(_SENTINEL),
    )


def has_mistyped_field(parsed: Column | str) -> Column:
    """Check whether any field of a parsed object had a value incompatible with its schema type."""
    return as_column(parsed)["flawed"].isNotNull()


def json_object(columns: Iterable[str]) -> Column:
    """Serialize columns to a JSON object, preserving order and nulls, with ISO-8601 UTC timestamps."""
    return to_json(struct(*columns), WRITE_OPTIONS)
