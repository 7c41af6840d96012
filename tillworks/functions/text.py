"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, substr, when

from tillworks.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"


def empty_as_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    text = as_column(col)
    return when(text != "", text)


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return coalesce(*map(empty_as_null, cols))


def strip_bom(col: ColumnOrName) -> Column:
    """Remove a single leading byte-order mark, if present."""
    text = as_column(col)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def mask_digits(col: ColumnOrName) -> Column:
    """Reduce a message to its template by replacing each sequence of ASCII digits with a single '#'."""
    return regexp_replace(col, "[0-9]+", "#")
