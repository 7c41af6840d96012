"""Schema inference for incoming files that have no declared schema.

The readers return records like those in ``deliveries``, with all fields nested in the ``record`` struct. The first
pass counts the value types in each column, and the second casts the values. Each column gets the narrowest
type that holds all its values without loss. Required numeric columns are the exception: if they contain a few
non-numeric values, those records are marked invalid. The first required column is the join key. It stays a
bigint, since a double would lose precision on large ids, so a fractional key also makes the record invalid.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from tillworks.functions import csv_text, json_values
from tillworks.functions.columns import evaluate_once
from tillworks.sources.deliveries import split_csv_files, split_json_files

INFERRED_TYPES = ("bigint", "double", "boolean", "string")
NUMERIC_TYPES = ("bigint", "double")
KEY_DECIMAL_TYPE = "decimal(38,19)"


def infer_csv_records(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Parse CSV files with an inferred schema. Headers may differ, but must include the ``required`` columns."""
    records = split_csv_files(
        files, lambda header: size(array_except(lit(list(required)), header)) == 0
    )
    record_error = when(size("fields") > size("header"), "too many fields")
    records = records.withColumn("reason", coalesce("rejection", record_error))

    cells = _filter_valid(records).select(
        "fields", posexplode("header").alias("place", "name")
    )
    types = _infer_column_types(
        cells.withColumn("kind", _infer_csv_type(get("fields", "place"))), required
    )
    values = {
        name: get("fields", (array_position("header", name) - 1).cast("int"))
        for name in types
    }
    return _cast_and_validate(
        records, types, values, _infer_csv_type, required, col("raw")
    )


def infer_json_records(
    files: DataFrame, required: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON array files, inferring a schema from the union of all fields. Nested values become JSON strings.

    Columns listed in ``first`` come first if present, and the rest are sorted by name.
    """
    fields = try_variant_get("element", "$", "map<string,variant>")
    records = split_json_files(files).withColumn("fields", evaluate_once(fields))
    record_error = when(
        col("pos").isNotNull() & col("fields").isNull(), "not an object"
    )
    records = records.withColumn("reason", coalesce("rejection", record_error))

    cells = records.select(
        explode("fields").alias("name", "value"), lit(0).alias("place")
    )
    types = _infer_column_types(
        cells.withColumn("kind", _infer_json_type(col("value"))), required
    )
    types = {name: types[name] for name in [*first, *types] if name in types}
    values = {name: col("fields")[name] for name in types}
    return _cast_and_validate(
        records, types, values, _infer_json_type, required, to_json("element")
    )


def _filter_valid(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull())


def _infer_csv_type(text: Column) -> Column:
    return (
        when(csv_text.plain_integer(text).isNotNull(), "bigint")
        .when(csv_text.plain_number(text).isNotNull(), "double")
        .when(text.rlike(r"(?i)\A(true|false)\z"), "boolean")
        .when(text.isNotNull(), "string")
    )


def _infer_json_type(value: Column) -> Column:
    json_type = schema_of_variant(value)
    return (
        when(json_type == "BIGINT", "bigint")
        .when(json_type.startswith("DECIMAL") | (json_type == "DOUBLE"), "double")
        .when(json_type == "BOOLEAN", "boolean")
        .when(~json_values.is_missing_or_null(value), "string")
    )


def _cast_and_validate(
    records: DataFrame,
    types: dict[str, str],
    values: dict[str, Column],
    infer_type: Callable[[Column], Column],
    required: Sequence[str],
    raw: Column,
) -> DataFrame:
    """Cast every column, and set ``reason`` on records with an invalid value in a required numeric column."""
    typed_columns = {
        name: values[name].try_cast(data_type) for name, data_type in types.items()
    }
    required_numeric = [name for name in required if types[name] in NUMERIC_TYPES]
    join_key = required[0]
    type_errors = [
        when(~infer_type(values[name]).isin(*NUMERIC_TYPES), f"{name} is not a number")
        for name in required_numeric
    ]
    if join_key in required_numeric:
        decimal_key = values[join_key].try_cast(KEY_DECIMAL_TYPE)
        typed_columns[join_key] = when(
            decimal_key % 1 == 0, decimal_key.try_cast("bigint")
        )
        type_errors.append(
            when(
                infer_type(values[join_key]).isNotNull()
                & typed_columns[join_key].isNull(),
                f"{join_key} is not a bigint",
            )
        )
    fields = [
        typed_columns[name].alias(alias)
        for name, alias in _resolve_case_collisions(list(types)).items()
    ]
    validated = records.withColumn("reason", coalesce("reason", *type_errors))
    raw_if_invalid = when(col("reason").isNotNull(), raw)
    return validated.select(
        "file_name",
        "pos",
        struct(*fields).alias("record"),
        "reason",
        raw_if_invalid.alias("raw"),
    )


def _infer_column_types(cells: DataFrame, required: Sequence[str]) -> dict[str, str]:
    """Infer column types, ordered by header position, then name. Required columns are included even without data."""
    type_counts = (
        cells.groupBy("name")
        .agg(
            F.min("place").alias("place"),
            *[
                count_if(col("kind") == data_type).alias(data_type)
                for data_type in INFERRED_TYPES
            ],
        )
        .orderBy("place", "name")
        .collect()
    )
    types = {
        row.name: _select_narrowest_type(row, row.name in required)
        for row in type_counts
    }
    return types | {name: "bigint" for name in required if name not in types}


def _select_narrowest_type(type_counts: Row, is_required: bool) -> str:
    n_numeric = type_counts.bigint + type_counts.double
    n_non_numeric = type_counts.boolean + type_counts.string
    if n_non_numeric == 0 or (is_required and n_numeric >= n_non_numeric):
        return "double" if type_counts.double else "bigint"
    return "string" if n_numeric or type_counts.string else "boolean"


def _resolve_case_collisions(names: list[str]) -> dict[str, str]:
    """Map column names to unique aliases, since Spark resolves names case-insensitively.

    When names differ only in case, all but one get a numeric suffix.
    """
    aliases, used_aliases = {}, set()
    for name in sorted(names, key=lambda name: name != name.lower()):
        candidates = (f"{name}.{n}" if n else name for n in range(len(names) + 1))
        aliases[name] = next(
            candidate
            for candidate in candidates
            if candidate and candidate.lower() not in used_aliases
        )
        used_aliases.add(aliases[name].lower())
    return {name: aliases[name] for name in names}
