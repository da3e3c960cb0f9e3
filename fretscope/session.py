"""SparkSession helpers. The library works with any session, so `build_session` is only a convenience."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries and solvers rerun the same plans; the default cache is too small for their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default of 4096 rows per read batch could be 20 GB of full-size uploads.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The JVM won't JIT-compile methods over 8000 bytes, which the log line rules would exceed with whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# For rows of tens of KB: small batches bound a task's memory, and small row groups let a table be split evenly.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(8 * 1024 * 1024),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library's jobs. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fretscope").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)
        )
    return spark


@contextmanager
def preferring(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL options that aren't already set. A streaming query keeps those it started with."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size, such as reading listed files."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_local(spark)
        else max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so that short ones use idle cores, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
