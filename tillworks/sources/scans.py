"""Fail-fast readers for well-formed CSV and JSON files. For files that may be malformed, see ``deliveries``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    lit,
    lower,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillworks.functions.columns import verbatim
from tillworks.functions.csv_text import missing_as_null, plain_integer, plain_number

Schema = StructType | str

# Disable column pruning so that the parser checks each record's field count.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    na_values: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on any header, field count or type mismatch.

    Without a schema, each column is inferred as bigint, double, boolean or string; dates remain strings. Fields
    matching ``na_values`` become null. ``multi_line`` allows quoted line breaks, but prevents Spark from
    splitting a file across tasks.
    """
    reader = spark.read.options(**STRICT_CSV_OPTIONS, multiLine=multi_line)
    if schema is not None and not na_values:
        return reader.csv(path, schema=schema)

    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = declared_schema and StructType(
        [StructField(name, StringType()) for name in declared_schema.names]
    )
    raw_df = reader.csv(path, schema=string_schema)
    null_tokens = ("", *(na_values or ()))
    raw_df = raw_df.select(
        *[
            missing_as_null(verbatim(name), null_tokens).alias(name)
            for name in raw_df.columns
        ]
    )
    types = (
        {field.name: field.dataType for field in declared_schema}
        if declared_schema
        else _infer_narrowest_types(raw_df)
    )
    return raw_df.select(
        *[_strict_cast(name, data_type) for name, data_type in types.items()]
    )


def _strict_cast(name: str, data_type: DataType | str) -> Column:
    """Cast a column, failing on invalid values whether or not ANSI mode is enabled."""
    text = verbatim(name)
    cast_error = raise_error(
        concat(lit(f"Mistyped value in the column {name}: "), text)
    )
    return coalesce(text.try_cast(data_type), when(text.isNotNull(), cast_error)).alias(
        name
    )


def _infer_narrowest_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that holds every value of each string column, in a single pass."""

    def infer_type(name: str):
        value = trim(verbatim(name))
        n_values = count(value)
        return (
            when(n_values == 0, "double")
            .when(count(plain_integer(value)) == n_values, "bigint")
            .when(count(plain_number(value)) == n_values, "double")
            .when(count_if(lower(value).isin("true", "false")) == n_values, "boolean")
            .otherwise("string")
        )

    return dict(
        zip(raw_df.columns, raw_df.agg(*map(infer_type, raw_df.columns)).first())
    )


def json_array_scan(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read files that each contain a JSON array of objects as one row per object, failing on malformed files.

    Each file is read by a single task. Inferred columns are in alphabetical order.
    """
    return spark.read.json(
        path, schema=schema, multiLine=True, mode="FAILFAST", allowSingleQuotes=False
    )
