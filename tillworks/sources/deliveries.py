"""Readers for incoming customer and sales files that validate each record against a declared schema.

Both readers return one row per record: ``file_name``, the zero-based position ``pos``, the typed fields and,
for invalid records, a ``reason`` and the ``raw`` text. A file with no records yields one row with a null ``pos``,
which has a reason if the file was rejected.

A single task splits each file into records, which are then repartitioned by block to cast large files in parallel.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tillworks.functions import csv_text, json_values
from tillworks.functions.columns import evaluate_once
from tillworks.functions.text import strip_bom

CUSTOMER_FIELDS = {"id": "bigint", "nombre": "string", "edad": "bigint"}
SALE_FIELDS = {"cliente_id": "bigint", "producto": "string", "monto": "double"}
RECORDS_PER_BLOCK = 256

# Strict converters for each declared type. Each returns null if the input value is not of that type.
CSV_CONVERTERS = {
    "bigint": csv_text.plain_integer,
    "double": csv_text.plain_number,
    "string": lambda text: text,
}
JSON_CONVERTERS = {
    "bigint": json_values.json_integer,
    "double": json_values.json_number,
    "string": json_values.json_string,
}
JSON_TYPES = {
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "string": ["string"],
}


def _repartition_by_block(records: DataFrame) -> DataFrame:
    return records.repartition("file_name", expr(f"pos div {RECORDS_PER_BLOCK}"))


def split_csv_files(
    files: DataFrame, is_valid_header: Callable[[Column], Column]
) -> DataFrame:
    """Split CSV files into one (file_name, header, rejection, pos, raw, fields) row per record.

    Files that are malformed or fail ``is_valid_header`` are rejected.
    """
    text = strip_bom("body")
    lines = when(csv_text.is_well_formed(text), csv_text.split_records(text))
    parsed = files.select("file_name", evaluate_once(lines).alias("lines"))
    rejection = (
        when(col("lines").isNull(), "not valid CSV")
        .when(is_valid_header(col("header")), None)
        .otherwise("unexpected header")
    )
    validated = parsed.withColumn(
        "header", csv_text.split_fields(get("lines", 0))
    ).withColumn("rejection", rejection)

    data_lines = when(col("rejection").isNull(), F.slice("lines", 2, size("lines")))
    records = validated.select(
        "file_name",
        "header",
        "rejection",
        posexplode_outer(data_lines).alias("pos", "raw"),
    )
    fields = transform(
        csv_text.split_fields("raw"), lambda field: csv_text.missing_as_null(field)
    )
    return _repartition_by_block(records).withColumn("fields", evaluate_once(fields))


def split_json_files(files: DataFrame) -> DataFrame:
    """Split JSON files into one (file_name, rejection, pos, element) row per array element.

    Files that are not a single strict JSON array are rejected.
    """
    json_values.allow_duplicate_keys(files.sparkSession)
    parsed = files.select(
        "file_name",
        evaluate_once(json_values.parse_strict_array("body")).alias("elements"),
    )
    validated = parsed.withColumn(
        "rejection", when(col("elements").isNull(), "not a JSON array")
    )
    return _repartition_by_block(
        validated.select(
            "file_name",
            "rejection",
            posexplode_outer("elements").alias("pos", "element"),
        )
    )


def csv_records(
    files: DataFrame, schema: Mapping[str, str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Parse and validate RFC 4180 files whose header exactly matches the schema. Missing fields are null."""
    records = split_csv_files(files, lambda header: header == lit(list(schema)))
    values = {name: get("fields", index) for index, name in enumerate(schema)}
    typed_columns = {
        name: CSV_CONVERTERS[data_type](values[name])
        for name, data_type in schema.items()
    }
    is_missing = {name: value.isNull() for name, value in values.items()}
    record_error = when(size("fields") > len(schema), "too many fields")
    return _validate_records(
        records, schema, typed_columns, is_missing, record_error, col("raw")
    )


def json_records(
    files: DataFrame, schema: Mapping[str, str] = SALE_FIELDS
) -> DataFrame:
    """Parse and validate the objects in JSON array files.

    Missing fields are null, extra fields are ignored, and types are not coerced.
    """
    elements = split_json_files(files).withColumn(
        "members", json_values.get_members("element", list(schema))
    )
    values = {name: col("members")[name] for name in schema}
    typed_columns = {
        name: JSON_CONVERTERS[data_type](values[name])
        for name, data_type in schema.items()
    }
    is_missing = {
        name: json_values.is_missing_or_null(value) for name, value in values.items()
    }
    record_error = when(
        col("pos").isNotNull() & col("members").isNull(), "not an object"
    )
    return _validate_records(
        elements, schema, typed_columns, is_missing, record_error, to_json("element")
    )


def _validate_records(
    records: DataFrame,
    schema: Mapping[str, str],
    typed_columns: Mapping[str, Column],
    is_missing: Mapping[str, Column],
    record_error: Column,
    raw: Column,
) -> DataFrame:
    """Add the typed fields and a ``reason``: the file rejection, else ``record_error``, else the first type error."""
    converted = records.withColumn(
        "typed",
        evaluate_once(struct(*[typed_columns[name].alias(name) for name in schema])),
    )
    type_errors = [
        when(
            col("typed")[name].isNull() & ~is_missing[name],
            f"{name} is not a {data_type}",
        )
        for name, data_type in schema.items()
    ]
    validated = converted.withColumn(
        "reason", coalesce("rejection", record_error, *type_errors)
    )
    raw_if_invalid = when(col("reason").isNotNull(), raw)
    return validated.select(
        "file_name",
        col("pos").cast("long"),
        "typed.*",
        "reason",
        raw_if_invalid.alias("raw"),
    )


def is_valid_record() -> Column:
    """Return a predicate that excludes invalid records and the placeholder rows of files with no records."""
    return col("pos").isNotNull() & col("reason").isNull()


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with their file name and position."""
    return records.filter(is_valid_record()).drop("reason", "raw")


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return rejected files (null ``pos``) and invalid records, each with its reason."""
    return records.filter(col("reason").isNotNull()).select(
        "file_name", "pos", "reason", "raw"
    )
