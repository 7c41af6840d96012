"""Readers for files containing one JSON object: named documents such as job specs, and name-to-id mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    max_by,
    posexplode_outer,
    raise_error,
    when,
)

from tillworks.functions import json_values
from tillworks.functions.columns import evaluate_once
from tillworks.functions.text import empty_as_null, strip_bom
from tillworks.sources.folders import read_folder

IGNORED = "ignored"
CORRUPT = "corrupt"
NAMELESS = "nameless"
VALID = "valid"


def classify_documents(
    files: DataFrame, key: str = "name", allow_bom: bool = True
) -> DataFrame:
    """Return one row per file with its ``status``, the name under ``key`` and the ``document`` text.

    A file is ignored unless it ends in lowercase '.json', corrupt unless it is a single strict JSON object,
    and nameless unless ``key`` holds a non-empty string. The full text is preserved, including unknown fields,
    except that the BOM is stripped if ``allow_bom`` is set.
    """
    json_values.allow_duplicate_keys(files.sparkSession)
    is_json = col("file_name").endswith(".json")
    documents = files.select(
        "file_name", (strip_bom("body") if allow_bom else col("body")).alias("document")
    )
    parsed = documents.withColumn(
        "_object",
        evaluate_once(when(is_json, json_values.parse_strict_field("document", key))),
    )
    with_name = parsed.withColumn(
        key, evaluate_once(empty_as_null(json_values.json_string("_object.value")))
    )
    status = (
        when(~is_json, IGNORED)
        .when(col("_object").isNull(), CORRUPT)
        .when(col(key).isNull(), NAMELESS)
    )
    return with_name.select(
        "file_name", status.otherwise(VALID).alias("status"), key, "document"
    )


def json_docs_scan(
    spark: SparkSession, folder: str, key: str = "name", on_corrupt: str = "fail"
) -> DataFrame:
    """Read the named documents in a folder as (file_name, key, document). A missing folder yields no rows.

    A corrupt file fails the query that reads it, unless ``on_corrupt="skip"``.
    """
    if on_corrupt not in ("fail", "skip"):
        raise ValueError(f"on_corrupt must be 'fail' or 'skip', not {on_corrupt!r}")
    documents = classify_documents(read_folder(spark, folder, missing_ok=True), key)
    is_valid = col("status") == VALID
    if on_corrupt == "fail":
        corrupt_error = raise_error(concat(lit("Corrupt JSON document: "), "file_name"))
        is_valid = when(col("status") == CORRUPT, corrupt_error).otherwise(is_valid)
    return documents.filter(is_valid).drop("status")


def parse_mappings(files: DataFrame) -> DataFrame:
    """Parse mapping files into one (file_name, place, name, job_id, readable) row per entry, including duplicates.

    A file with no entries yields one row with a null name.
    """
    json_values.allow_duplicate_keys(files.sparkSession)
    parsed = files.select(
        "file_name",
        evaluate_once(json_values.parse_strict_entries("body")).alias("entries"),
    )
    flagged = parsed.withColumn("readable", col("entries").isNotNull())
    entries = flagged.select(
        "file_name", "readable", posexplode_outer("entries").alias("place", "entry")
    )
    name = col("entry.key")
    job_id = json_values.json_integer("entry.value")
    return entries.select(
        "file_name", "place", name.alias("name"), job_id.alias("job_id"), "readable"
    )


def deduplicate_entries_with_position(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed mapping entries by file and name, returning (file_name, name, job_id, place).

    ``place`` is the one-based position in the file. A duplicated name keeps its last id and its first position.
    """
    grouped = entries.filter(col("name").isNotNull()).groupBy("file_name", "name")
    return grouped.agg(
        max_by("job_id", "place").alias("job_id"),
        (F.min("place").cast("long") + 1).alias("place"),
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return the result of ``deduplicate_entries_with_position`` without the ``place`` column."""
    return deduplicate_entries_with_position(entries).drop("place")


def mapping_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a mapping file or a folder of mapping files. Raises if the path is missing.

    ``job_id`` is null unless the value is a 64-bit integer. Unparseable files yield no rows.
    """
    return deduplicate_entries(parse_mappings(read_folder(spark, path)))
