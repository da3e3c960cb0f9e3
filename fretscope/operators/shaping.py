"""Query plan helpers that control partitioning and avoid recomputation without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.session import get_parallelism

_SPLIT_BYTES = 128 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(rows) < num_cores * _SPLIT_BYTES
        and len(rows.inputFiles()) < num_cores
    )
    return rows.repartition(num_cores) if is_small else rows


def merge_group(rows: DataFrame) -> Column:
    """Return a grouping key for pre-merging per-partition sketches, so that no single task merges them all."""
    return (F.spark_partition_id() % get_parallelism(rows.sparkSession)).alias(
        "merge_group"
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Uses a generator because the optimizer would inline a plain alias into every filter that references a field.
    """
    return (
        rows.withColumn("_fields", struct)
        .selectExpr("*", "inline(array(_fields))")
        .drop("_fields")
    )


def share_via_shuffle(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Reuse expensive rows across the branches of a query when caching is unavailable, e.g. in streaming.

    Shuffling each row as one struct blocks filter pushdown and column pruning, so all branches reuse one exchange.
    """
    return (
        rows.select(F.struct("*").alias("_row"))
        .repartition(num_partitions)
        .selectExpr("inline(array(_row))")
    )
