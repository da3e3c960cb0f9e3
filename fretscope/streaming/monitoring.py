"""Mean confidence over seven-day sliding windows that start at every UTC midnight, updated as events arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fretscope.domain import WINDOW_DAYS
from fretscope.functions.scores import to_fixed_point, fixed_point_mean
from fretscope.operators.events import CAPTURE_TIME_COLUMN
from fretscope.sources.store import Table
from fretscope.streaming.core import deduplicate_stream, start, upsert_batch

_WINDOW_KEY = ["model_version", "window_start"]


def track_confidence(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the windows that each batch updates, per model version. Late events always update their windows."""
    projected_df = events.select(
        "event_id",
        "logged_at",
        "model_version",
        CAPTURE_TIME_COLUMN,
        "confidence_score",
    )
    windows_df = (
        deduplicate_stream(projected_df, ["event_id"])
        .groupBy(
            "model_version",
            F.window(CAPTURE_TIME_COLUMN, f"{WINDOW_DAYS} days", "1 day"),
        )
        .agg(
            F.count("*").alias("n_events"),
            fixed_point_mean(
                F.sum(to_fixed_point("confidence_score")), F.count("*")
            ).alias("mean_confidence"),
        )
        .selectExpr(
            "model_version",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_events",
            "mean_confidence",
        )
    )
    commit = partial(
        upsert_batch, Table(events.sparkSession, f"{output}/windows"), _WINDOW_KEY
    )
    return start(windows_df, commit, f"{output}/checkpoints/windows", every, "update")


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    return Table(spark, f"{output}/windows").read_latest(_WINDOW_KEY)
