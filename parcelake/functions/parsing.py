"""Split CSV lines into fields and parse fields into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field ends at the next unquoted comma. An unclosed quote is treated as a literal character.
_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'

# Validate the format first: Spark's casts also accept padding, 'NaN', '1d' and date-only values.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Typed exports may contain NaN, infinities and fractional seconds, which must round-trip through
# the raw zone.
_TYPED_SOURCE_PATTERNS = _TYPE_PATTERNS | {
    "double": _TYPE_PATTERNS["double"] + r"|\A(?:NaN|-?Infinity)\z",
    "timestamp_ntz": _TYPE_PATTERNS["timestamp_ntz"].removesuffix(r"\z")
    + r"(?:\.[0-9]{1,6})?\z",
}

# Candidate types for schema inference, narrowest first, mapped to their SQL types.
INFERRED_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
}


def named(name: str) -> Column:
    """Reference a column by its literal header name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes inside them. Empty fields become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; null unless it is a valid value in the accepted format."""
    if sql_type == "string":
        return text
    return when(text.rlike(_TYPE_PATTERNS[sql_type]), text.try_cast(sql_type))


def parse_raw_column(name: str, sql_type: str, strict: bool) -> Column:
    """Parse a raw zone string column as ``sql_type``. If ``strict``, raise on malformed values."""
    text = named(name)
    if sql_type == "string":
        return text
    value = when(text.rlike(_TYPED_SOURCE_PATTERNS[sql_type]), text.try_cast(sql_type))
    if strict:
        error_message = concat(
            lit(f"MALFORMED_RECORD: {name} is not a {sql_type}: "), text
        )
        value = coalesce(value, when(text.isNotNull(), raise_error(error_message)))
    return value.alias(name)


def inferred_type(text: Column) -> Column:
    """Return an aggregate that infers the column's type.

    Selects the first of ``INFERRED_TYPES`` that parses all non-null values, defaulting to 'string'.
    """
    type_matches = (
        when((count(text) > 0) & (count(parse(text, sql_type)) == count(text)), name)
        for name, sql_type in INFERRED_TYPES.items()
    )
    return coalesce(*type_matches, lit("string"))


def cast_column(column: str, sql_type: str, strict: bool = True) -> Column:
    """Cast a column, ignoring ANSI mode. Malformed values raise if ``strict``, else become null."""
    value = col(column)
    converted = value.try_cast(sql_type)
    if strict:
        error_message = concat(
            lit(f"{column} is not a {sql_type}: "), value.cast("string")
        )
        converted = coalesce(
            converted, when(value.isNotNull(), raise_error(error_message))
        )
    return converted.alias(column)
