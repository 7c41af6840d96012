"""DataFrame size estimates that do not trigger a Spark job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or a very large value if unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return True if the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_num_tasks(df: DataFrame) -> int:
    """Return the task count for compute-heavy stages whose cost Spark would underestimate from shuffle size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
