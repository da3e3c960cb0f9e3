"""Manage checkpoints and working directories in the scratch directory shared by all executors."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fretscope.session import is_local, preferring
from fretscope.sources import filesystem
from fretscope.sources.tables import read_parquet

logger = logging.getLogger(__name__)

# Upstream shuffle files are no longer needed once a checkpoint is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Checkpoint directories created in the innermost `temporary_checkpoints` block.
_tracked_checkpoints: ContextVar[list[str]] = ContextVar("made")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a session on one machine may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="fretscope-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared scratch directory, where it survives executor loss.

    Unlike DataFrame.checkpoint, this gives the optimizer accurate size statistics. An inherited estimate grows without
    bound in iterative joins, and can be so low for a file listing that Spark would broadcast it.
    """
    return _saved(rows, _get_checkpoint_dir(rows.sparkSession))


def checkpoint_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count those matching `condition` (default: all) in a single pass."""
    observation = Observation()
    count_expr = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    checkpointed_df = checkpoint(rows.observe(observation, count_expr.alias("n")))
    return checkpointed_df, observation.get["n"]


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit, even after an error. DataFrames derived from them become unreadable.

    This includes checkpoints created through `run_concurrently`. Checkpoints from other threads, earlier checkpoints
    and working directories are kept. Failed deletions are logged, not raised. Tasks of a failed write that are still
    shutting down can leave a partial file behind.
    """
    checkpoint_dirs: list[str] = []
    reset_token = _tracked_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _tracked_checkpoints.reset(reset_token)
        for folder in checkpoint_dirs:
            try:
                fs, hadoop_path = filesystem.resolve_filesystem(spark, folder)
                fs.delete(hadoop_path, True)
            except Py4JError as error:
                logger.warning("the checkpoint %s is left behind: %s", folder, error)


def run_checkpointed_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, checkpointing each output, and return the final checkpoint.

    Once a stage's output is written, its intermediate checkpoints and the previous stage's output are deleted. At most
    two outputs exist at a time, and only the last one is kept.
    """
    if not stages:
        return rows
    folder = _get_checkpoint_dir(rows.sparkSession)
    with temporary_checkpoints(rows.sparkSession):
        return _saved(stages[-1](run_checkpointed_stages(rows, stages[:-1])), folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "checkpoint")
    _tracked_checkpoints.get([]).append(folder)
    return folder


def _saved(rows: DataFrame, folder: str) -> DataFrame:
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    return read_parquet(rows.sparkSession, folder, rows.schema)
