"""Parse RFC 4180 CSV in a column. Unlike Spark's file reader, this preserves record positions and field counts.

All regex repetition is possessive, so matching takes linear time and constant stack space for any input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

# Exact field values treated as null in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

_FIELD = r'(?>(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'
_INTEGER = r"\A-?[0-9]++\z"
_NUMBER = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"


def is_well_formed(text: ColumnOrName) -> Column:
    """Check that CSV text has no misplaced or unclosed quotes and no bare CR outside quotes."""
    return as_column(text).rlike(rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z")


def split_records(text: ColumnOrName) -> Column:
    """Split well-formed CSV text into records, skipping blank lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them without trimming whitespace."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_as_null(
    field: Column, na_values: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Replace the field with null if it exactly matches one of ``na_values``."""
    return when(~field.isin(*na_values), field)


def plain_integer(field: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer, returning null if invalid or out of range."""
    return when(field.rlike(_INTEGER), field.try_cast("long"))


def plain_number(field: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, returning null if invalid."""
    return when(field.rlike(_NUMBER), field.try_cast("double"))
