"""Strict CSV parsing with built-in expressions.

Spark's CSV reader repairs malformed quoting, trims numbers, skips blank-looking lines and cannot report
why a line is invalid. This module defines the exact rules a load needs to accept or reject whole files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?Z?"

# Required format for each type. The subsequent cast rejects overflow and invalid calendar dates.
TYPE_PATTERNS = {
    IntegralType: "[+-]?[0-9]+",
    FractionalType: "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?",
}


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field that starts with a double quote must end at its closing quote; inside it, the delimiter is
    literal and a doubled quote is an escaped quote. Nothing is trimmed and backslashes are literal.
    """
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter == '"':
        raise ValueError(
            "the delimiter must be one character other than a letter, digit or double quote"
        )
    separator = f"\\{delimiter}"
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+)'
    is_well_formed = line.rlike(f"\\A{field}(?:{separator}{field})*+\\z")
    raw_fields = regexp_extract_all(
        concat(lit(delimiter), line), lit(f"{separator}({field})"), 1
    )
    return when(~line.contains('"'), split(line, separator)).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def parse_value_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses the SQL expression `expr` as `data_type`. Empty or malformed values become null."""
    if isinstance(data_type, StringType):
        return f"IF({expr} = '', NULL, {expr})"
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return f"IF({expr} RLIKE r'\\A{pattern}\\z', try_cast({expr} AS {data_type.simpleString()}), NULL)"
    raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
