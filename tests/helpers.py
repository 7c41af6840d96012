"""Test helpers for building small inputs, reading outputs without Spark, and comparing rows regardless of order."""

import csv
import io
import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Physical plan nodes for Cartesian or nested loop joins, and for processing rows in Python workers.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


class QueryResult(NamedTuple):
    dtypes: list
    plan: str
    rows: list


def run_query(spark, data_dir, query):
    result_df = query(spark, data_dir)
    return QueryResult(
        result_df.dtypes, get_executed_plan(result_df), result_df.collect()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan):
    assert not [node for node in UNSCALABLE_NODES if node in plan], plan


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` against the Parquet tables in ``data_dir`` and return the DuckDB relation."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def write_files(directory, contents_by_name):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_part_texts(directory):
    return [
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    ]


def read_csv_parts(directory):
    """Return the header and the records of all CSV part files in filename order. All headers must match."""
    parts = [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_texts(directory)
    ]
    (header,) = {tuple(part[0]) for part in parts}
    return list(header), [record for part in parts for record in part[1:]]


def read_mapping_parts(directory):
    return {
        name: job_id
        for text in read_part_texts(directory)
        for name, job_id in json.loads(text).items()
    }


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets. Floats have a tolerance for summation order, and NaN equals NaN."""

    def mask_floats(row):
        return repr(
            tuple("float" if isinstance(value, float) else value for value in row)
        )

    def get_floats(row):
        return [
            1e300 if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    def to_tuples(rows):
        return [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]

    actual, expected = to_tuples(actual), to_tuples(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"
    for left, right in zip(
        *(
            sorted(rows, key=lambda row: (mask_floats(row), get_floats(row)))
            for rows in (actual, expected)
        )
    ):
        for a, b in zip(get_floats(left), get_floats(right)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (left, right)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_shuffle_loss(spark):
    """Simulate losing the executor that holds all shuffle files by unregistering its map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before(monkeypatch, table):
    """Make the next write to a versioned table fail, as if the job had been killed just before it."""

    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        for method in ("append", "replace", "upsert"):
            patch.setattr(table, method, raise_stopped)
        yield
