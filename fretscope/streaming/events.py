"""Streaming jobs that write events and log lines to tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fretscope import schemas
from fretscope.operators.events import (
    CAPTURE_TIME_COLUMN,
    SESSION_COLUMNS,
    to_prediction_records,
    capture_day,
    session_aggregates,
)
from fretscope.operators.logs import (
    Sender,
    build_envelopes,
    parse_log_lines,
    quarantined,
)
from fretscope.operators.shaping import share_via_shuffle
from fretscope.plans.logs import get_record_store
from fretscope.session import get_parallelism
from fretscope.sources.store import Table
from fretscope.streaming.core import (
    append_batch,
    append_deduplicated_daily,
    cached,
    deduplicate_stream,
    start,
    upsert_batch,
)

_FIRST_VIEWS_SCHEMA = schemas.struct(
    session_id=schemas.STRING,
    image_hash=schemas.STRING,
    day=schemas.DATE,
    event_id=schemas.STRING,
    image_capture_timestamp=schemas.TIMESTAMP,
    confidence_score=schemas.DOUBLE,
)

_RECORDED_FIELDS = (
    "event_id",
    "sent_event_id",
    CAPTURE_TIME_COLUMN,
    "predicted_class",
    "confidence_score",
    "image_hash",
)


def get_log_table(spark: SparkSession, output: str) -> Table:
    """Return the JSON Lines table of envelopes written by `ship_events`."""
    return Table(spark, f"{output}/logs", schemas.ENVELOPE, file_format="json")


def ship_events(
    events: DataFrame, sender: Sender, output: str, every: str | None = None
) -> StreamingQuery:
    """Write exactly one envelope per event to the log folder, even if events or batches are redelivered."""
    deduplicated_df = deduplicate_stream(
        events.select(*schemas.EVENT.names), ["event_id"]
    )
    commit = partial(append_batch, get_log_table(events.sparkSession, output))
    return start(
        build_envelopes(deduplicated_df, sender),
        commit,
        f"{output}/checkpoints/logs",
        every,
    )


def first_views(spark: SparkSession, output: str) -> Table:
    """Return the table of deduplicated events written by `drop_refreshes`, partitioned by UTC day."""
    return Table(
        spark,
        f"{output}/first_views",
        _FIRST_VIEWS_SCHEMA,
        partition_by=["day"],
        rebalance=True,
    )


def drop_refreshes(
    events: DataFrame, output: str, every: str | None = None, horizon_days: int = 4
) -> StreamingQuery:
    """Append one event per session, image and UTC day to `first_views`, no matter how late it arrives.

    `horizon_days` doesn't affect the result. It trades state size against how often the output table is read.
    """
    df = events.withColumn("day", capture_day())
    table = first_views(events.sparkSession, output)
    keys = ["session_id", "image_hash"]
    checkpoint = f"{output}/checkpoints/first_views"
    return append_deduplicated_daily(
        df.select(*_FIRST_VIEWS_SCHEMA.names),
        keys,
        table,
        horizon_days,
        checkpoint,
        every,
    )


def summarise_sessions(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the session summaries that each batch updates; read them with `read_sessions`. Sessions never time out."""
    deduplicated_df = deduplicate_stream(
        events.select("event_id", *SESSION_COLUMNS), ["event_id"]
    )
    summaries_df = deduplicated_df.groupBy("session_id").agg(
        F.count("*").alias("n_events"), *session_aggregates()
    )
    commit = partial(
        upsert_batch, Table(events.sparkSession, f"{output}/sessions"), ["session_id"]
    )
    return start(
        summaries_df, commit, f"{output}/checkpoints/sessions", every, "update"
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    return Table(spark, f"{output}/sessions").read_latest(["session_id"])


def store_records(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Load log lines that arrive in log_id order into the record store {output}/records, and quarantine invalid ones.

    Duplicates of an event may differ and the first must be kept, which streaming deduplication doesn't guarantee. The
    state therefore holds each event's first line and the timestamps of the first and last batch that contained it. A
    batch writes only the events whose two timestamps are equal, and never reads the store.

    Parsing is the expensive step, so it runs once per line and on all cores, even if a batch has few files.
    """
    spark = lines.sparkSession
    n_partitions = get_parallelism(lines.sparkSession)
    required_columns = [
        *schemas.LOG_LINES.names,
        *_RECORDED_FIELDS,
        "violations",
        "is_valid",
    ]
    parsed_df = parse_log_lines(lines.repartition(n_partitions)).withColumn(
        "message", F.expr("if(is_valid, NULL, message)")
    )
    parsed_df = share_via_shuffle(parsed_df.select(*required_columns), n_partitions)
    records_df = to_prediction_records(
        parsed_df.filter("is_valid").withColumn(
            "input_method", F.lit(None).cast("string")
        )
    )
    record = F.struct(
        "log_id",
        *[name for name in schemas.PREDICTION_RECORDS.names if name != "log_id"],
    )
    by_event = records_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        "event_id"
    )
    earliest_df = by_event.agg(
        F.min(record).alias("record"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )
    invalid_df = quarantined(parsed_df).select(F.struct("*").alias("invalid"))
    output_df = (
        earliest_df.filter("is_new")
        .select("record")
        .unionByName(invalid_df, allowMissingColumns=True)
    )
    tables = {
        "invalid": Table(spark, f"{output}/quarantine"),
        "record": get_record_store(spark, f"{output}/records"),
    }

    def commit(batch: DataFrame, token: str) -> None:
        with cached(batch) as cached_df:
            for struct_col, table in tables.items():
                table.append(
                    cached_df.filter(F.col(struct_col).isNotNull()).select(
                        f"{struct_col}.*"
                    ),
                    token,
                )

    return start(output_df, commit, f"{output}/checkpoints/records", every, "update")
