"""Read and write logs as JSON Lines files, and deliver them to a sink."""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope import schemas
from fretscope.functions.times import JSON_TIME_OPTIONS
from fretscope.shipping import ship_package
from fretscope.sources import filesystem
from fretscope.sources.taskfiles import TaskFileSystem

# A sink takes one batch of JSON lines and raises if delivery fails. It runs on the executors.
Sink = Callable[[bytes], None]


class FolderSink:
    """A sink that writes each batch to a file named by its content hash, which makes retries idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = filesystem.qualify_path(spark, folder)
        filesystem.make_folder(spark, folder)

    def __call__(self, payload: bytes) -> None:
        TaskFileSystem(self.folder).create(
            f"{hashlib.sha256(payload).hexdigest()}.jsonl", payload
        )


def send_envelopes(envelopes: DataFrame, sink: Sink) -> DataFrame:
    """Send envelopes in batches when the result is evaluated. The result holds (event_id, line, error) of the failures.

    A failed batch doesn't block the others. Sorting ensures that a retried task produces the same batches.
    """
    ship_package(envelopes.sparkSession.sparkContext)

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            try:
                sink("\n".join([*batch["line"].to_pylist(), ""]).encode())
            except Exception as error:
                yield batch.append_column(
                    "error", pa.repeat(f"{type(error).__name__}: {error}", len(batch))
                )

    line = F.to_json(F.struct(*schemas.ENVELOPE.names)).alias("line")
    lines = envelopes.sortWithinPartitions("event_id").select("event_id", line)
    return lines.mapInArrow(send_batches, "event_id string, line string, error string")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType = schemas.LOG_LINES
) -> DataFrame:
    """Read logs from JSON Lines files. A malformed envelope fails the job; a malformed message inside one is kept."""
    return spark.read.schema(schema).options(mode="FAILFAST", timeZone="UTC").json(path)


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Export log lines to a new directory, in the format that `read_json_lines` expects."""
    lines.write.options(**JSON_TIME_OPTIONS).json(path)
