"""Jobs that ship events to logs, load and merge logged events, and persist prediction records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators import events as event_operators
from fretscope.operators import logs
from fretscope.operators.joins import not_in
from fretscope.scratch import checkpoint
from fretscope.sources.logs import FolderSink, Sink, send_envelopes
from fretscope.sources.store import Table

logger = logging.getLogger(__name__)


def ship_events(
    events_df: DataFrame, sender: logs.Sender, output: str, sink: Sink | None = None
) -> DataFrame:
    """Send one envelope per event, by default as JSON lines to {output}/logs, and return the undelivered lines.

    A failed delivery does not block the others: its lines are written to {output}/undelivered with the error, and the
    failure is logged. Delivery is at-least-once across runs, so all log consumers deduplicate by event_id.
    """
    spark = events_df.sparkSession
    envelopes_df = logs.build_envelopes(
        events_df.select(*schemas.EVENT.names).distinct(), sender
    )
    failed_df = send_envelopes(
        envelopes_df, sink or FolderSink(spark, f"{output}/logs")
    )
    failure_observation = Observation()
    undelivered_df = Table(spark, f"{output}/undelivered").append(
        failed_df.observe(failure_observation, F.count("error").alias("n"))
    )
    if n_failed := failure_observation.get["n"]:
        logger.error(
            "%d events were not delivered; they are listed in %s/undelivered",
            n_failed,
            output,
        )
    return undelivered_df


def quarantine_and_deduplicate(parsed_lines_df: DataFrame, output: str) -> DataFrame:
    """Checkpoint the parsed lines, write invalid ones to {output}/quarantine, and return each event's first delivery."""
    checkpointed_df = checkpoint(
        parsed_lines_df.withColumn("message", F.expr("if(is_valid, NULL, message)"))
    )
    Table(checkpointed_df.sparkSession, f"{output}/quarantine").append_new(
        logs.quarantined(checkpointed_df), ["log_id"]
    )
    return logs.deduplicate_deliveries(checkpointed_df)


def load_events(lines_df: DataFrame, output: str) -> DataFrame:
    """Parse raw log lines, append the new events to the typed table {output}/events, and return the full table."""
    events_table = Table(lines_df.sparkSession, f"{output}/events")
    events_table.append_new(
        quarantine_and_deduplicate(
            logs.flag_integer_overflow(logs.parse_log_lines(lines_df)), output
        ),
        ["event_id"],
    )
    return events_table.read()


def merge_into_events(
    lines_df: DataFrame, output: str, initial: DataFrame | None = None
) -> DataFrame:
    """Insert the logged events that are missing from {output}/events, and return a daily merge report.

    A new table is seeded with the deduplicated `initial` events.
    """
    events_table = Table(
        lines_df.sparkSession, f"{output}/events", schemas.STORED_EVENTS
    )
    logged_df = logs.to_stored_events(
        quarantine_and_deduplicate(
            logs.flag_integer_overflow(logs.parse_log_lines(lines_df)), output
        )
    )
    if initial is None or events_table.exists():
        existing_df = events_table.read()
        events_table.append_new(logged_df, ["event_id"])
    else:
        existing_df = initial
        events_table.append(
            existing_df.distinct().unionByName(
                not_in(
                    logged_df, existing_df.select("event_id").distinct(), ["event_id"]
                )
            )
        )
    return event_operators.merge_report(existing_df, logged_df)


def get_record_store(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of prediction records, partitioned by UTC date."""
    return Table(
        spark,
        path,
        schemas.PREDICTION_RECORDS,
        partition_by=["record_date"],
        rebalance=True,
    )


def store_records(events_df: DataFrame, path: str) -> DataFrame:
    """Append new events to their date partitions in the record store, and return all stored records."""
    store = get_record_store(events_df.sparkSession, path)
    events_with_defaults_df = events_df.selectExpr(
        "*", "bigint(NULL) AS log_id", "event_id AS sent_event_id"
    )
    store.append_new(
        event_operators.to_prediction_records(events_with_defaults_df).distinct(),
        ["record_date", "event_id"],
    )
    return store.read()
