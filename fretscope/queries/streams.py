"""Queries that backfill a table through a streaming job, restarting it between batches, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.operators.events import CAPTURE_TIME_COLUMN, SESSION_COLUMNS
from fretscope.operators.logs import Sender
from fretscope.operators.scoring import PREDICTION_COLUMNS
from fretscope.operators.shaping import repartition_if_small
from fretscope.plans.collection import list_raw_candidates
from fretscope.plans.logs import get_record_store
from fretscope.queries.inputs import (
    load_deployed_model,
    read_log_lines,
    read_packed_files,
    read_inference_events,
    create_working_catalog,
)
from fretscope.scratch import new_scratch_path
from fretscope.sources.folders import FolderTree
from fretscope.sources.store import Table
from fretscope.sources.tables import read_table
from fretscope.streaming import catalog, events, monitoring, scoring
from fretscope.streaming.alerts import WindowAlerts
from fretscope.streaming.backfill import backfill


def _read_event_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read inference events, pruned to the columns the job needs because a backfill copies its input."""
    return read_inference_events(spark, data_dir).select(
        "event_id", "logged_at", *columns
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify submissions as they arrive and log an event for each scored image."""
    model = load_deployed_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    submissions_df = repartition_if_small(read_table(spark, data_dir, "submissions"))
    backfill(
        submissions_df,
        "submitted_at",
        partial(scoring.score_submissions, model=model, output=output_dir),
    )
    return (
        Table(spark, f"{output_dir}/predictions")
        .read()
        .select("submission_id", "input_method", "outcome", *PREDICTION_COLUMNS)
    )


def stream_event_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship each event exactly once to a log directory and return the envelopes with three parsed message fields."""
    output_dir = new_scratch_path(spark, "stream")
    job = partial(events.ship_events, sender=Sender("Dev"), output=output_dir)
    backfill(read_inference_events(spark, data_dir), "logged_at", job)
    parsed_event = F.from_json(
        "message",
        "event_id string, image_capture_timestamp timestamp, confidence_score double",
    )
    return (
        events.get_log_table(spark, output_dir)
        .read()
        .select(F.inline(F.array(parsed_event)), "*")
    )


def stream_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into the record store, quarantining invalid lines, and return the stored records."""
    output_dir = new_scratch_path(spark, "stream")
    backfill(
        read_log_lines(spark, data_dir),
        "log_id",
        partial(events.store_records, output=output_dir),
    )
    sent_id_expr = "if(id_was_generated, NULL, event_id) AS sent_event_id"
    records_df = get_record_store(spark, f"{output_dir}/records").read()
    return records_df.selectExpr(
        "log_id",
        sent_id_expr,
        "record_date",
        "ts",
        "predicted_class",
        "confidence",
        "image_hash",
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates caused by page refreshes, keeping one event per image, session and day."""
    output_dir = new_scratch_path(spark, "stream")
    events_df = _read_event_history(
        spark,
        data_dir,
        "session_id",
        "image_hash",
        CAPTURE_TIME_COLUMN,
        "confidence_score",
    )
    backfill(events_df, "logged_at", partial(events.drop_refreshes, output=output_dir))
    return events.first_views(spark, output_dir).read()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate events by user session and return the final summaries."""
    output_dir = new_scratch_path(spark, "stream")
    events_df = _read_event_history(spark, data_dir, *SESSION_COLUMNS)
    backfill(
        events_df, "logged_at", partial(events.summarise_sessions, output=output_dir)
    )
    return events.read_sessions(spark, output_dir)


def stream_rolling_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean confidence per model version over sliding 7-day windows, updating them as late events arrive."""
    output_dir = new_scratch_path(spark, "stream")
    events_df = _read_event_history(
        spark, data_dir, "model_version", CAPTURE_TIME_COLUMN, "confidence_score"
    )
    backfill(
        events_df, "logged_at", partial(monitoring.track_confidence, output=output_dir)
    )
    return monitoring.read_windows(spark, output_dir)


def stream_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final alert for each closed 7-day window whose mean confidence is below the threshold."""
    alerts = WindowAlerts(spark, new_scratch_path(spark, "stream"))
    backfill(read_inference_events(spark, data_dir), "logged_at", alerts.start)
    return alerts.finish()


def stream_catalog_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming records into the catalog, enforcing both unique constraints, and return the final catalog."""
    target_catalog = create_working_catalog(spark, data_dir)
    backfill(
        read_table(spark, data_dir, "catalog_inserts"),
        "seq",
        partial(catalog.insert_records, catalog=target_catalog),
    )
    catalog_df = target_catalog.read_with_origin()
    return catalog_df.select(
        "id",
        "seq",
        "given_internal_id",
        "source",
        "source_id",
        "label",
        "original_filename",
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw image files written to a watched directory in three batches and return the new catalog records."""
    target_catalog = create_working_catalog(spark, data_dir)
    watched_tree = FolderTree(spark, new_scratch_path(spark, "watched"))
    last_id = target_catalog.last_id()
    candidates_df = list_raw_candidates(read_packed_files(spark, data_dir))
    for bucket in range(3):
        watched_tree.write_files(
            candidates_df.filter(F.pmod(F.xxhash64("path"), F.lit(3)) == bucket)
        )
        catalog.ingest_files(watched_tree, target_catalog).awaitTermination()
    inserted_df = target_catalog.read().filter(F.col("id") > last_id)
    return inserted_df.select(
        "source", "source_id", "path", "label", "image_hash", "width", "height"
    )
