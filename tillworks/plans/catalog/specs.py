"""Resolve which job spec files a deployment uses, and extract their fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    parse_json,
    posexplode,
    try_variant_get,
    when,
)

from tillworks.functions import json_values
from tillworks.operators.joins import skewed_join
from tillworks.operators.keyed import latest_by_key
from tillworks.operators.selection import distinct_names
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.documents import CORRUPT, NAMELESS, VALID, classify_documents
from tillworks.sources.sinks import table_sink

TASK_STRING_PATHS = {
    "task_key": "$.task_key",
    "notebook_path": "$.notebook_task.notebook_path",
    "input_path": "$.notebook_task.base_parameters.input_path",
    "output_path": "$.notebook_task.base_parameters.output_path",
    "existing_cluster_id": "$.existing_cluster_id",
}


def valid_specs(documents: DataFrame) -> DataFrame:
    """Return (name, file_name, spec) for every file classified as valid for deployment."""
    return documents.filter(col("status") == VALID).select(
        "name", "file_name", col("document").alias("spec")
    )


def unusable_specs(documents: DataFrame) -> DataFrame:
    """Return (file_name, status, document) for every file classified as corrupt or nameless."""
    return documents.filter(col("status").isin(CORRUPT, NAMELESS)).select(
        "file_name", "status", "document"
    )


def effective_specs(files: DataFrame) -> DataFrame:
    """Deduplicate valid specs by name, keeping the one whose file name sorts last."""
    return latest_by_key(valid_specs(classify_documents(files)), "name", "file_name")


def spec_names(files: DataFrame) -> DataFrame:
    """Return the distinct names of the jobs that a deployment would create or update."""
    return distinct_names(classify_documents(files), "name")


def repository_names(files: DataFrame) -> DataFrame:
    """Return the names that job selection treats as repo-managed. Unlike deployment, this skips files with a BOM."""
    return distinct_names(classify_documents(files, allow_bom=False), "name")


def spec_field(path: str) -> Column:
    """Extract the variant at a JSON path such as '$.tasks' from the ``spec`` column."""
    return json_values.get_member(parse_json("spec"), path)


def scan_specs(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``used`` and ``quarantine`` tables, and return each file's status."""
    documents = materialize(classify_documents(files))
    latest_specs = latest_by_key(valid_specs(documents), "name", "file_name")
    used, _ = run_in_parallel(
        files.sparkSession,
        lambda: table_sink(latest_specs, filesystem.join(out_dir, "used")),
        lambda: table_sink(
            unusable_specs(documents), filesystem.join(out_dir, "quarantine")
        ),
    )
    with_used_file = skewed_join(
        documents,
        used.select("name", col("file_name").alias("used_file")),
        "name",
        "left",
    )
    status = (
        when(col("status") != VALID, col("status"))
        .when(col("file_name") == col("used_file"), "used")
        .otherwise("superseded")
    )
    return with_used_file.select(
        "file_name", status.alias("status"), "name", "used_file"
    )


def extract_tasks(specs: DataFrame) -> DataFrame:
    """Explode specs into one typed row per task. Missing values and values of the wrong JSON type become null."""
    tasks = try_variant_get(spec_field("$.tasks"), "$", "array<variant>")
    return specs.select("name", posexplode(tasks).alias("task_no", "task")).select(
        "name",
        col("task_no").cast("long"),
        *[
            json_values.json_string(json_values.get_member("task", path)).alias(name)
            for name, path in TASK_STRING_PATHS.items()
        ],
        json_values.json_integer(
            json_values.get_member("task", "$.timeout_seconds")
        ).alias("timeout_seconds"),
    )


def paths(specs: DataFrame) -> DataFrame:
    """Return (name, writes, path) for every non-empty task input or output path."""
    io_paths = explode(
        create_map(lit(False), "input_path", lit(True), "output_path")
    ).alias("writes", "path")
    return extract_tasks(specs).select("name", io_paths).filter(col("path") != "")
