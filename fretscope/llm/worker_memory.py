"""Utilities that prevent Python worker memory from accumulating across the stages of a job.

Spark reuses workers across stages. The Arrow and libc allocators each retain freed memory, and neither can reuse the
other's, so a long pipeline would otherwise need the sum of its stages' peak memory instead of the maximum.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import wraps

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

# By default a batch of texts can reach 64 MB, held both off-heap in the JVM and in the Python worker.
_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_stage_caches: dict[int | None, dict] = {}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Parquet reader and Arrow batch sizes, unless they are already configured on the session.

    The settings are not restored, because DataFrames are evaluated lazily, after the function that built them returns.
    """
    for key, value in _SMALL_BATCH_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))


def get_stage_cache() -> dict:
    """Return this worker's cache for the current stage. A stage's first call releases memory from earlier stages."""
    task_context = TaskContext.get()
    stage_id = task_context.stageId() if task_context else None
    if stage_id not in _stage_caches:
        _stage_caches.clear()
        release_freed_memory()
    return _stage_caches.setdefault(stage_id, {})


def kept_for_stage(build: Callable) -> Callable:
    """Memoize a function across tasks until the worker starts another stage."""

    @wraps(build)
    def wrapper(*args: Hashable):
        cache, key = get_stage_cache(), (build, *args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return wrapper


def release_freed_memory() -> None:
    """Release this process's freed memory to the operating system. The driver calls this after fitting a model."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
