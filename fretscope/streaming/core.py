"""Shared streaming utilities: starting queries with exactly-once batch commits, and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fretscope.functions.times import utc_start_of_day
from fretscope.scratch import temporary_checkpoints
from fretscope.session import preferring, get_parallelism
from fretscope.shipping import ship_package
from fretscope.sources import filesystem
from fretscope.sources.store import Table

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# Keep state on disk in RocksDB with changelog checkpointing. Row count tracking is off because it costs extra reads.
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system Hadoop already writes checksums, and the default manager spawns processes for each rename.
_MOUNT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start(
    stream: DataFrame,
    commit: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    has_timers: bool = False,
) -> StreamingQuery:
    """Start a query that calls `commit(batch, token)` per micro-batch. Replayed batches keep their idempotency token.

    `every` is the trigger interval, such as '1 minute'. Without it, the query processes the available data and stops.
    `has_timers` enables no-data micro-batches, so that state timeouts can fire. Tables that `commit` saves with
    `scratch.checkpoint` are kept only for the duration of the batch.
    """
    spark = stream.sparkSession
    settings = _SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(has_timers).lower(),
    }
    if filesystem.qualify_path(spark, checkpoint).startswith("file:"):
        settings |= _MOUNT_SETTINGS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_checkpoints(spark):
            commit(batch, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    with preferring(spark, settings):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def append_batch(table: Table, batch: DataFrame, token: str) -> DataFrame:
    """Append the output of a stateful stream. A replayed batch is still executed so that its state is committed."""
    if table.has(token):
        batch.write.format("noop").mode("append").save()
    return table.append(batch, token)


def upsert_batch(
    table: Table, keys: Sequence[str], batch: DataFrame, token: str
) -> None:
    """Append a stateful stream's updated rows for `read_latest`, and periodically compact away superseded versions."""
    append_batch(table, batch, token)
    table.compact_latest(keys)


@contextmanager
def cached(batch: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Run a stateful batch once, whole, for several writes. A part that is lost is computed again from its state.

    Without `eager`, the block's first action runs the batch, and must read all of it, as an aggregate does.
    """
    batch.persist()
    if eager:
        batch.count()
    try:
        yield batch
    finally:
        batch.unpersist()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key across batches and restarts. Keys are kept in the on-disk state store and never evicted."""
    return _deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def append_deduplicated_daily(
    stream: DataFrame,
    keys: Sequence[str],
    table: Table,
    horizon_days: int,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per key and `day` to a table partitioned by `day`, with bounded state and in any arrival order.

    The state holds the keys of the latest `horizon_days` days. Spark would drop older rows as late, so all rows also
    bypass the state, and those from evicted days are checked against just those partitions of the table. Each commit
    records the last evicted day, which is the watermark for the next batch.
    """
    keys, epoch_day = [*keys, "day"], F.unix_date("day")
    event_time_df = _deduplicate_within_batches(stream, keys).withColumn(
        "_midnight", utc_start_of_day("day")
    )
    state_keys = [*keys, "_midnight"]
    # The stateful operator needs this shuffle anyway. The bypass branch reuses it, so the source is read only once.
    shuffled_df = _repartition_to_match_state(
        event_time_df.withWatermark("_midnight", f"{horizon_days} days"),
        state_keys,
        checkpoint,
    )
    deduplicated_df = shuffled_df.dropDuplicates(state_keys).select(
        *stream.columns, F.lit(True).alias("_by_state")
    )
    combined_df = deduplicated_df.union(
        shuffled_df.select(*stream.columns, F.lit(False))
    )

    def commit(batch: DataFrame, token: str) -> None:
        # The initial watermark is the Unix epoch.
        watermark_day = max(
            (commit.mark or 0 for commit in table.commits(token)), default=0
        )
        from_state = F.col("_by_state")
        with cached(
            batch.filter(
                from_state == F.coalesce(epoch_day > watermark_day, F.lit(True))
            ),
            eager=False,
        ) as df:
            max_day, n_late = df.agg(F.max(epoch_day), F.count_if(~from_state)).first()
            new_df = df.filter(from_state)
            if n_late:
                new_df = new_df.union(
                    table.absent(df.filter(~from_state).dropDuplicates(keys), keys)
                )
            table.append(
                new_df, token, mark=max(watermark_day, (max_day or 0) - horizon_days)
            )

    return start(combined_df, commit, checkpoint, every)


def _repartition_to_match_state(
    stream: DataFrame, keys: Sequence[str], checkpoint: str
) -> DataFrame:
    """Repartition to match the query's only stateful operator, whose partition count is fixed across restarts."""
    spark = stream.sparkSession
    if not filesystem.matching(spark, f"{checkpoint}/commits/[0-9]*"):
        return stream.repartition(*keys)
    state_metadata = spark.read.format("state-metadata").load(checkpoint).first()
    return stream.repartition(state_metadata["numPartitions"], *keys)


def _deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce skew.

    Spark's streaming deduplication shuffles every row, so a hot key with a third of the rows would overload one task.
    """
    ship_package(stream.sparkSession.sparkContext)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
