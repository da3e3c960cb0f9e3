"""Queries that aggregate stored inference events and track confidence over time."""

from pyspark.sql import DataFrame, SparkSession

from fretscope.operators import drift, events
from fretscope.queries.inputs import read_inference_events

DASHBOARD_FIELDS = (
    "model_version",
    "predicted_class",
    "image_format",
    "num_channels",
    "input_method",
)

# An image that accounts for at least this fraction of all events skews the confidence metrics.
FREQUENT_IMAGE_MIN_SHARE = 0.005


def scores_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's class probabilities into one row per class for charting."""
    return events.explode_class_scores(read_inference_events(spark, data_dir))


def event_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose probabilities, predicted class and confidence are inconsistent."""
    return events.find_inconsistent_events(read_inference_events(spark, data_dir))


def dedupe_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by image hash, returning the earliest prediction and the event count per image."""
    return events.first_event_per_image(read_inference_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions by user session."""
    return events.summarize_sessions(read_inference_events(spark, data_dir))


def event_metrics_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, confidence and latency metrics grouped by each dashboard field."""
    return events.metrics_by_field(
        read_inference_events(spark, data_dir), DASHBOARD_FIELDS
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per model version and day."""
    return events.latency_percentiles(read_inference_events(spark, data_dir))


def distinct_images_and_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct image and session counts per day and over a trailing 7-day window."""
    return events.estimate_distinct_counts(read_inference_events(spark, data_dir))


def frequent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: images submitted often enough to skew the metrics."""
    frequent_df = events.find_frequent_images(
        read_inference_events(spark, data_dir), FREQUENT_IMAGE_MIN_SHARE
    )
    return frequent_df.toDF("image_hash", "est_events", "est_share")


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between model versions on the images scored by both."""
    return events.version_agreement(read_inference_events(spark, data_dir))


def rolling_confidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's trailing 168-hour mean confidence, partitioned by model version."""
    return drift.per_event_rolling_mean(read_inference_events(spark, data_dir))


def rolling_confidence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and 7-day rolling mean confidence per model version."""
    return drift.daily_trend(read_inference_events(spark, data_dir))


def confidence_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-confidence episodes per model version, with start date, minimum rolling mean and recovery date."""
    return drift.alert_episodes(
        drift.daily_trend(read_inference_events(spark, data_dir)), "model_version"
    )


def confidence_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the confidence distribution, using each model version's first week as the baseline."""
    return drift.weekly_drift(read_inference_events(spark, data_dir))
