"""Monitoring jobs that compute daily metrics and alerts from raw log lines. Reruns do not duplicate alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.domain import CONFIDENCE_THRESHOLD
from fretscope.functions import tags
from fretscope.operators import drift, logs
from fretscope.operators.events import CAPTURE_TIME_COLUMN
from fretscope.plans.logs import quarantine_and_deduplicate
from fretscope.sources.store import Table

MAX_ERROR_RATE = 0.25


def monitor_confidence(
    lines_df: DataFrame,
    output: str,
    environment: str = "PROD",
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Write an environment's daily 7-day rolling mean confidence, and an alert for each day it drops below `threshold`.

    Confidence scores are persisted across runs, so the logs may cover much less than the window, and runs may overlap.
    """
    environment_tag = tags.environment_tag(environment)
    history_table = Table(lines_df.sparkSession, f"{output}/confidences")
    events_df = quarantine_and_deduplicate(
        logs.parse_log_lines(lines_df), output
    ).select("event_id", CAPTURE_TIME_COLUMN, "confidence_score", "ddtags")
    history_table.append_new(events_df, ["event_id"])
    daily_totals_df = drift.daily_totals(
        history_table.read().filter(tags.has_tag("ddtags", environment_tag))
    )
    trend_df = drift.with_alerts(
        drift.daily_rolling_mean(daily_totals_df), threshold=threshold
    )

    environment_path = f"{output}/{environment.lower()}"
    daily_confidence_df = Table(
        lines_df.sparkSession, f"{environment_path}/daily_confidence"
    ).replace(trend_df)
    alerts_df = (
        daily_confidence_df.filter("alert_raised")
        .withColumn("threshold", F.lit(threshold))
        .drop("below", "alert_raised")
    )
    Table(lines_df.sparkSession, f"{environment_path}/confidence_alerts").append_new(
        alerts_df, ["day"]
    )
    return daily_confidence_df


def monitor_log_errors(
    lines_df: DataFrame, output: str, max_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Write the daily rate of invalid log lines per environment, and an alert wherever it exceeds `max_rate`.

    The input must cover whole days. Rates are upserted: `read_latest(["day", "env"])` returns the latest across all runs.
    """
    error_rates_df = Table(lines_df.sparkSession, f"{output}/error_rates").append(
        logs.error_rates(logs.parse_log_lines(lines_df), max_rate)
    )
    Table(lines_df.sparkSession, f"{output}/error_alerts").append_new(
        error_rates_df.filter("alert").drop("alert"), ["day", "env"]
    )
    return error_rates_df
