"""Replay a stored table through a streaming job, for backfills and for testing a job on historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fretscope.scratch import new_scratch_path
from fretscope.sources import filesystem
from fretscope.streaming.inboxes import read_parquet_stream

# History is often sorted by arrival, so only a few tasks write each batch. Cap the file size to keep reads parallel.
_ROWS_PER_FILE = 200_000


def backfill(
    history_df: DataFrame,
    arrival_col: str,
    job: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Run `job` over all of `history_df` in batches of roughly equal size, ordered by `arrival_col`.

    Batches are moved into the stream's input folder one at a time. The job is restarted for each and resumes from its
    checkpoint. Rows with the same `arrival_col` value go in the same batch.
    """
    spark = history_df.sparkSession
    scratch_path = new_scratch_path(history_df.sparkSession, "backfill")
    sort_key = F.col(arrival_col).cast("double")
    quantiles = F.percentile_approx(
        sort_key, [i / batches for i in range(1, batches + 1)], 30 * batches
    )
    boundaries = history_df.agg(quantiles).first()[0]
    batch_col = sum(
        ((sort_key > boundary).cast("int") for boundary in (boundaries or [])[:-1]),
        F.lit(0),
    )
    writer = history_df.withColumn("_batch", batch_col).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.partitionBy("_batch").parquet(f"{scratch_path}/waiting")

    filesystem.make_folder(spark, f"{scratch_path}/inbox")
    stream = read_parquet_stream(spark, f"{scratch_path}/inbox", history_df.schema)
    for batch_index in range(batches):
        for staged_path in filesystem.matching(
            spark, f"{scratch_path}/waiting/_batch={batch_index}"
        ):
            filesystem.rename(spark, staged_path, f"{scratch_path}/inbox/{batch_index}")
            job(stream).awaitTermination()
    if not boundaries:
        history_df.write.parquet(f"{scratch_path}/inbox/empty")
        job(stream).awaitTermination()
