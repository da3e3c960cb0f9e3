"""Low-confidence alerts on seven-day sliding windows, triggered by an event-time timeout in each window's state."""

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fretscope import schemas
from fretscope.domain import CONFIDENCE_THRESHOLD, WINDOW_DAYS
from fretscope.functions.scores import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    fixed_point_mean,
)
from fretscope.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from fretscope.operators.events import CAPTURE_TIME_COLUMN, capture_day
from fretscope.sources import filesystem
from fretscope.sources.store import Table
from fretscope.streaming.core import cached, deduplicate_stream, start

_ALERTS_SCHEMA = schemas.struct(
    window_start=schemas.TIMESTAMP,
    window_end=schemas.TIMESTAMP,
    n_events=schemas.LONG,
    mean_confidence=schemas.DOUBLE,
)

# Timestamps are epoch microseconds, and each window is keyed by its `end`.
_PARTIAL_SUMS_SCHEMA = "n_events long, total decimal(38, 0), last_captured long"


class WindowAlerts:
    """Emit one final alert for each closed window whose mean confidence is below the threshold.

    Events logged more than `grace_seconds` after capture go to `late_events`. All others are counted, regardless of
    delivery delay. A window closes once an event's capture and log times are both past its end plus the grace period;
    a watermark on capture time alone would let one device with clock skew close windows early. Events that arrive out
    of `logged_at` order can still raise an alert for a closed window, but never update or retract one.

    Window aggregates are kept as keyed state, one small row per calendar day. A micro-batch never reads the output of
    earlier ones, and every batch after the first commits only to the tables it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = CONFIDENCE_THRESHOLD,
        grace_seconds: int = 3600,
    ):
        self.spark = spark
        self.checkpoint = f"{output}/checkpoints/alerts"
        self.threshold = round(threshold * FIXED_POINT_SCALE)
        self.grace = grace_seconds * MICROS_PER_SECOND
        self.alerts = Table(spark, f"{output}/alerts", _ALERTS_SCHEMA)
        self.late_events = Table(spark, f"{output}/late_events", schemas.STORED_EVENTS)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        is_late = (
            F.unix_micros("logged_at") - F.unix_micros(CAPTURE_TIME_COLUMN) > self.grace
        )
        late_df = deduplicate_stream(events.where(is_late), ["event_id"]).select(
            F.struct("*").alias("late")
        )
        on_time_df = events.where(~is_late).select(
            "event_id", CAPTURE_TIME_COLUMN, "logged_at", "confidence_score"
        )
        alerts_df = self._low_windows(
            _compute_partial_sums(deduplicate_stream(on_time_df, ["event_id"]))
        )
        output_df = alerts_df.select(
            F.struct(*_alert_columns()).alias("alert")
        ).unionByName(late_df, allowMissingColumns=True)
        return start(output_df, self._commit, self.checkpoint, every, has_timers=True)

    def windows(self) -> DataFrame:
        """Return each window's state as of the last batch: end, n_events, total, last_captured and is_alerted."""
        metadata_df = self.spark.read.format("state-metadata").load(self.checkpoint)
        operator_id = (
            metadata_df.where("operatorName = 'applyInPandasWithState'")
            .first()
            .operatorId
        )
        state_df = (
            self.spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(self.checkpoint)
        )
        return state_df.select("key.end", "value.groupState.*")

    def finish(self) -> DataFrame:
        """After the stream has ended, permanently close windows based on capture time alone and return all alerts."""
        if filesystem.matching(self.spark, f"{self.checkpoint}/commits/[0-9]*"):
            with cached(self.windows()) as windows_df:
                closed_until = (
                    windows_df.agg(F.max("last_captured")).first()[0] or 0
                ) - self.grace
                closed_df = windows_df.where(
                    F.col("end").between(self._finished_until() + 1, closed_until)
                )
                alerts_df = closed_df.where(
                    f"NOT is_alerted AND total < n_events * {self.threshold}BD"
                )
                self.alerts.append(
                    alerts_df.select(*_alert_columns()), mark=closed_until
                )
        return self.alerts.read()

    def _low_windows(self, partial_sums_df: DataFrame) -> DataFrame:
        """Emit the aggregates of each closed window whose mean confidence is below the threshold, once per window.

        Spark drops rows older than the watermark, so partial sums are sent to their windows with a null event time.
        Their `clock` goes in a separate row that only advances the watermark.
        """
        threshold = self.threshold

        def update_state(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            (end,), (n_events, total, last_captured, is_alerted) = (
                key,
                state.getOption or (0, 0, 0, False),
            )
            for batch in () if state.hasTimedOut else batches:
                n_events = n_events + int(batch.n_events.sum())
                total = Decimal(sum(map(int, batch.total), int(total)))
                last_captured = max(last_captured, int(batch.last_captured.max()))
            if state.getCurrentWatermarkMs() < end // 1000:
                state.setTimeoutTimestamp(int(end) // 1000 - 1)
            elif total < n_events * threshold and not is_alerted:
                is_alerted = True
                yield pd.DataFrame(
                    [
                        {
                            "end": end,
                            "n_events": n_events,
                            "total": total,
                            "last_captured": last_captured,
                        }
                    ]
                )
            state.update((n_events, total, last_captured, is_alerted))

        exploded_df = partial_sums_df.withColumn(
            "days_left", F.explode(F.lit(list(range(WINDOW_DAYS + 1))))
        )
        event_time_df = exploded_df.withColumn(
            "clock", F.expr("if(days_left = 0, timestamp_micros(clock), NULL)")
        )
        sums_df = event_time_df.withWatermark(
            "clock", f"{self.grace} microseconds"
        ).where("clock IS NULL")
        by_window = sums_df.withColumn(
            "end", (F.col("day") + F.col("days_left")) * MICROS_PER_DAY
        ).groupBy("end")
        output_schema = f"end long, {_PARTIAL_SUMS_SCHEMA}"
        state_schema = f"{_PARTIAL_SUMS_SCHEMA}, is_alerted boolean"
        return by_window.applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def _commit(self, batch: DataFrame, token: str) -> None:
        is_alert = F.unix_micros("alert.window_end") > self._finished_until()
        with cached(batch) as cached_df:
            n_alerts, n_late = cached_df.agg(
                F.count_if(is_alert), F.count("late")
            ).first()
            if n_late or not self.late_events.exists():
                self.late_events.append(
                    cached_df.where("late IS NOT NULL").select("late.*"), token
                )
            if n_alerts or not self.alerts.exists():
                self.alerts.append(cached_df.where(is_alert).select("alert.*"), token)

    def _finished_until(self) -> int:
        return max(
            (
                commit.mark
                for commit in self.alerts.commits()
                if commit.mark is not None
            ),
            default=-(2**62),
        )


def _compute_partial_sums(events: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch by day, so a window receives a few rows per task instead of all its events."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregations = [
                ("units", "count"),
                ("units", "sum"),
                ("captured", "max"),
                ("clock", "max"),
            ]
            daily_sums = (
                pa.table(batch)
                .group_by("day", use_threads=False)
                .aggregate(aggregations)
            )
            yield from daily_sums.rename_columns(
                ["day", "n_events", "total", "last_captured", "clock"]
            ).to_batches()

    return events.select(
        F.unix_date(capture_day()).alias("day"),
        to_fixed_point("confidence_score").alias("units"),
        F.unix_micros(CAPTURE_TIME_COLUMN).alias("captured"),
        F.unix_micros(F.least(CAPTURE_TIME_COLUMN, "logged_at")).alias("clock"),
    ).mapInArrow(aggregate_batches, f"day int, {_PARTIAL_SUMS_SCHEMA}, clock long")


def _alert_columns() -> list[Column]:
    return [
        F.timestamp_micros(F.col("end") - WINDOW_DAYS * MICROS_PER_DAY).alias(
            "window_start"
        ),
        F.timestamp_micros("end").alias("window_end"),
        F.col("n_events"),
        fixed_point_mean(F.col("total"), F.col("n_events")).alias("mean_confidence"),
    ]
