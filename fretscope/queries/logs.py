"""Queries that ship events as log lines and parse log lines into events, metrics and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators.logs import Sender, parse_log_lines
from fretscope.plans import logs, monitoring
from fretscope.plans.validation import write_by_verdict
from fretscope.queries.inputs import read_log_lines
from fretscope.scratch import new_scratch_path
from fretscope.sources.logs import read_json_lines, write_json_lines
from fretscope.sources.tables import read_table


def ship_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each event to a log directory as an envelope and return the written envelopes."""
    output_dir = new_scratch_path(spark, "shipping")
    logs.ship_events(
        read_table(spark, data_dir, "inference_events"), Sender("PROD"), output_dir
    )
    envelopes_df = read_json_lines(spark, f"{output_dir}/logs", schemas.ENVELOPE)
    return envelopes_df.select(
        F.get_json_object("message", "$.event_id").alias("event_id"), "*"
    )


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that fail validation in each log message, writing valid and quarantined lines separately."""
    parsed_df = parse_log_lines(read_log_lines(spark, data_dir)).select(
        *schemas.LOG_LINES.names, "is_valid", "violations"
    )
    return write_by_verdict(parsed_df, new_scratch_path(spark, "lines")).select(
        "log_id", "is_valid", "violations"
    )


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, deduplicated, typed events from a JSON Lines log export, with defaults and UTC timestamps."""
    output_dir = new_scratch_path(spark, "loading")
    write_json_lines(read_log_lines(spark, data_dir), f"{output_dir}/export")
    events_df = logs.load_events(
        read_json_lines(spark, f"{output_dir}/export"), output_dir
    )
    event_columns = [
        f"{name}.*" if name == "all_class_probabilities" else name
        for name in schemas.EVENT.names
    ]
    return events_df.select("log_id", "sent_event_id", *event_columns)


def merge_logs_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert logged events missing from the event table and return daily stored, matched and added counts."""
    existing_df = read_table(spark, data_dir, "inference_events")
    return logs.merge_into_events(
        read_log_lines(spark, data_dir),
        new_scratch_path(spark, "merging"),
        initial=existing_df,
    )


def inference_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all events to an empty record store and return the stored records."""
    records_df = logs.store_records(
        read_table(spark, data_dir, "inference_events"),
        new_scratch_path(spark, "records"),
    )
    return records_df.drop("log_id", "id_was_generated")


def confidence_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 7-day rolling mean confidence from raw production logs and flag days that raise an alert."""
    trend_df = monitoring.monitor_confidence(
        read_log_lines(spark, data_dir), new_scratch_path(spark, "monitor")
    )
    return trend_df.drop("mean_confidence")


def log_error_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate of invalid log lines per environment and flag rates above the alert threshold."""
    return monitoring.monitor_log_errors(
        read_log_lines(spark, data_dir), new_scratch_path(spark, "monitor")
    )
