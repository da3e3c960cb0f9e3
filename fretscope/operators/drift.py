"""Monitor prediction confidence over time to detect drift between user images and the training data.

Daily windows run on pre-aggregated data with one row per day, so their size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretscope.domain import CONFIDENCE_THRESHOLD, WINDOW_DAYS
from fretscope.functions.scores import (
    CONFIDENCE_BANDS,
    confidence_band,
    to_fixed_point,
    fixed_point_mean,
)
from fretscope.functions.times import MICROS_PER_DAY, to_local_date
from fretscope.operators.events import (
    CAPTURE_TIME_COLUMN,
    capture_day,
    deduplicate_events,
)
from fretscope.operators.joins import skew_safe_join
from fretscope.operators.ordering import with_running_sums

# The per-event window is summed in time slices of 2**26 microseconds (about 67 seconds).
_SLICE_BITS = 26


def confidence_aggregates() -> list[Column]:
    """Return aggregate expressions for `n_events` and `total`, the exact fixed-point sum of confidence."""
    return [
        F.count("*").alias("n_events"),
        F.sum(to_fixed_point("confidence_score")).alias("total"),
    ]


def daily_totals(unique_events: DataFrame, *keys: str) -> DataFrame:
    """Compute `confidence_aggregates` per key and UTC day."""
    return unique_events.groupBy(*keys, capture_day()).agg(*confidence_aggregates())


def daily_rolling_mean(
    totals: DataFrame, *keys: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """From `daily_totals`, compute each day's mean and the event-weighted mean over the last `days` calendar days."""
    rolling_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    rolling_n = F.sum("n_events").over(rolling_window)
    return totals.select(
        *keys,
        "day",
        "n_events",
        fixed_point_mean(F.col("total"), F.col("n_events")).alias("mean_confidence"),
        rolling_n.alias("rolling_n"),
        fixed_point_mean(F.sum("total").over(rolling_window), rolling_n).alias(
            "rolling_mean"
        ),
    )


def daily_trend(events: DataFrame) -> DataFrame:
    """Deduplicate the events and compute `daily_rolling_mean` per model version."""
    unique_events = deduplicate_events(
        events, "model_version", CAPTURE_TIME_COLUMN, "confidence_score"
    )
    return daily_rolling_mean(
        daily_totals(unique_events, "model_version"), "model_version"
    )


def with_alerts(
    trend: DataFrame, *keys: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add `below` (rolling mean under the threshold) and `alert_raised` (first day of each run of such days)."""
    was_below = F.lag("below", 1, False).over(Window.partitionBy(*keys).orderBy("day"))
    flagged = trend.withColumn("below", F.col("rolling_mean") < threshold)
    return flagged.withColumn("alert_raised", F.col("below") & ~was_below)


def alert_episodes(
    trend: DataFrame, *keys: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return one row per run of days below the threshold. Days without events neither end nor extend a run."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    with_episode_ids = with_alerts(trend, *keys, threshold=threshold).withColumns(
        {
            "episode": F.count_if("alert_raised").over(day_window),
            "next_day": F.lead("day").over(day_window),
        }
    )
    episodes = with_episode_ids.filter("below").groupBy(*keys, "episode")
    return episodes.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.sum("n_events").alias("n_events"),
        F.min("rolling_mean").alias("lowest_mean"),
        F.max_by("next_day", "day").alias("recovered_on"),
    ).drop("episode")


def per_event_rolling_mean(events: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For each event, compute its model version's event count and mean confidence over the last `days` x 24 hours.

    Both bounds are inclusive, with microsecond precision. A range window would put all of a version's events in one
    task. Instead, each timestamp emits a positive delta on entering the window and a negative delta on expiry, and the
    running sum of those deltas can be partitioned by time slice.
    """
    # Filter up front: the joins below would infer this filter for only some uses of `unique_events`, preventing shuffle reuse.
    timestamped = events.withColumn("at", F.unix_micros(CAPTURE_TIME_COLUMN)).filter(
        "model_version IS NOT NULL AND at IS NOT NULL"
    )
    unique_events = deduplicate_events(
        timestamped, "model_version", "at", "confidence_score"
    )
    per_timestamp = (
        unique_events.groupBy("model_version", "at")
        .agg(*confidence_aggregates())
        .withColumnRenamed("n_events", "n")
    )
    expiry_expr = f"at + {days * MICROS_PER_DAY + 1}"
    deltas = per_timestamp.selectExpr(
        "model_version",
        f"stack(2, at, n, total, {expiry_expr}, -n, -total) AS (at, n, total)",
    )
    sliced = deltas.withColumn("slice", F.shiftright("at", _SLICE_BITS))
    running_sums = with_running_sums(
        sliced, ["model_version"], ["at"], rolling_n="n", rolling_total="total"
    ).filter("n > 0")
    means = running_sums.select(
        "model_version",
        "at",
        "rolling_n",
        fixed_point_mean(F.col("rolling_total"), F.col("rolling_n")).alias(
            "rolling_mean"
        ),
    )
    return skew_safe_join(
        unique_events, means, ["model_version", "at"], keys_from=timestamped
    ).select(
        "event_id",
        "model_version",
        F.timestamp_micros("at").alias(CAPTURE_TIME_COLUMN),
        "rolling_n",
        "rolling_mean",
    )


def weekly_drift(events: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each week's confidence bands against the version's first week."""
    week_start = F.date_sub(
        to_local_date(CAPTURE_TIME_COLUMN),
        F.weekday(to_local_date(CAPTURE_TIME_COLUMN)),
    ).alias("week_start")
    band = confidence_band("confidence_score").alias("band")
    unique_events = deduplicate_events(
        events, "model_version", week_start, band, "predicted_class"
    )
    # Additive smoothing: add 0.5 to every band's count to avoid log(0) for empty bands.
    share_exprs = ", ".join(
        f"(count_if(band = {i}) + 0.5D) / (count(*) + {CONFIDENCE_BANDS / 2}D)"
        for i in range(CONFIDENCE_BANDS)
    )
    weekly = unique_events.groupBy("model_version", "week_start").agg(
        F.count("*").alias("n_events"),
        F.expr("count_if(predicted_class = 'electric') / count(*) AS electric_share"),
        F.expr(f"array({share_exprs}) AS shares"),
    )
    with_baseline = weekly.selectExpr(
        "*",
        "first(shares) OVER (PARTITION BY model_version ORDER BY week_start) AS baseline",
    )
    psi_expr = "aggregate(zip_with(shares, baseline, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term)"
    return with_baseline.selectExpr(
        "model_version",
        "week_start",
        "n_events",
        "electric_share",
        f"{psi_expr} AS drift",
    )
