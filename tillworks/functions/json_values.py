"""Strict, type-preserving JSON parsing built on Spark's parsers.

Spark stops parsing after the first value, so it accepts '{"a": 1} junk'. To detect trailing content, these
functions parse '[<text>,<sentinel>]' instead. The sentinel is a hash of the text and is parsed as the second
element only if the text contains exactly one value.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from tillworks.functions.columns import ColumnOrName, as_column

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. By default Spark treats such documents as corrupt."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_sentinel(
    text: Column, open_bracket: str, sentinel_prefix: str, sentinel_suffix: str
) -> Column:
    pair = concat(
        lit("["),
        text,
        lit("," + sentinel_prefix),
        xxhash64(text),
        lit(sentinel_suffix + "]"),
    )
    return when(text.rlike(rf"\A\s*+\{open_bracket}"), pair)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def parse_strict_field(col: ColumnOrName, key: str) -> Column:
    """Return a struct whose ``value`` is the variant at ``key``, or null unless the text is exactly one JSON object.

    The object's other fields are validated but not materialized.
    """
    text = as_column(col)
    schema = ArrayType(StructType([StructField(key, VariantType())]))

    def extract_field(pair: Column) -> Column:
        sentinel_matches = json_integer(get(pair, 1)[key]) == xxhash64(text)
        return when(sentinel_matches, struct(get(pair, 0)[key].alias("value")))

    return _bind(
        from_json(
            _wrap_with_sentinel(text, "{", "{" + json.dumps(key) + ":", "}"),
            schema,
            STRICT_OPTIONS,
        ),
        extract_field,
    )


def parse_strict_array(col: ColumnOrName) -> Column:
    """Parse exactly one JSON array as ``array<variant>``, returning null for any other input."""
    text = as_column(col)
    return _bind(
        from_json(
            _wrap_with_sentinel(text, "[", "[", "]"),
            "array<array<variant>>",
            STRICT_OPTIONS,
        ),
        lambda pair: when(
            json_integer(get(get(pair, 1), 0)) == xxhash64(text), get(pair, 0)
        ),
    )


def parse_strict_entries(col: ColumnOrName) -> Column:
    """Parse exactly one JSON object into (key, value) pairs in source order, keeping duplicates, or return null."""
    text = as_column(col)
    return _bind(
        from_json(
            _wrap_with_sentinel(text, "{", '{"seal":', "}"),
            "array<map<string,variant>>",
            STRICT_OPTIONS,
        ),
        lambda pair: when(
            json_integer(get(pair, 1)["seal"]) == xxhash64(text),
            map_entries(get(pair, 0)),
        ),
    )


def get_member(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a case-sensitive path such as '$.a.b', or null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def get_members(value: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return a struct of the variants at the case-sensitive ``keys``, or null if the value is not an object."""
    return as_column(value).try_cast(
        StructType([StructField(key, VariantType()) for key in keys])
    )


def is_missing_or_null(value: ColumnOrName) -> Column:
    """Check whether the value is missing (SQL null) or JSON null."""
    return as_column(value).isNull() | is_variant_null(value)


def json_type(value: ColumnOrName) -> Column:
    """Return the type name: null, boolean, string, array, object, integer (see ``json_integer``), otherwise number."""
    spark_type = lower(substring_index(schema_of_variant(value), "<", 1))
    names = {
        "void": "null",
        "bigint": "integer",
        **{name: name for name in ("boolean", "string", "array", "object")},
    }
    return coalesce(
        create_map(*[lit(x) for pair in names.items() for x in pair])[spark_type],
        lit("number"),
    )


def json_string(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def json_integer(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null. 1.0 and "1" are not integers."""
    return when(schema_of_variant(value) == "BIGINT", as_column(value).try_cast("long"))


def json_number(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    spark_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        spark_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
        as_column(value).try_cast("double"),
    )
