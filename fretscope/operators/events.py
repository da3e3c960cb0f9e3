"""Summaries of stored prediction events.

Events are delivered at least once, so each summary first deduplicates them on only the columns it needs. All later
steps aggregate before shuffling, which prevents a hot session or image from skewing a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.domain import CLASSES, LABELS, WINDOW_DAYS
from fretscope.functions import scores
from fretscope.functions.times import to_local_date
from fretscope.operators.shaping import merge_group

CAPTURE_TIME_COLUMN = "image_capture_timestamp"
SESSION_COLUMNS = (
    "session_id",
    CAPTURE_TIME_COLUMN,
    "confidence_score",
    "inference_latency_ms",
    "predicted_class",
)

# 2**16 HyperLogLog registers give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return event_id and the given columns, one row per event. Assumes duplicates are identical in every column."""
    return events.select("event_id", *columns).distinct()


def capture_day() -> Column:
    return to_local_date(CAPTURE_TIME_COLUMN).alias("day")


def to_prediction_records(events: DataFrame) -> DataFrame:
    """Convert events and their log metadata to permanent prediction records, omitting session and file name."""
    return events.select(
        "event_id",
        to_local_date(CAPTURE_TIME_COLUMN).alias("record_date"),
        F.col(CAPTURE_TIME_COLUMN).alias("ts"),
        "predicted_class",
        F.col("confidence_score").alias("confidence"),
        "image_hash",
        "input_method",
        "log_id",
        F.col("sent_event_id").isNull().alias("id_was_generated"),
    )


def explode_class_scores(events: DataFrame) -> DataFrame:
    """Unpivot the class probabilities to one row per event and class."""
    deduplicated = deduplicate_events(
        events, "predicted_class", "all_class_probabilities.*"
    )
    unpivoted = deduplicated.unpivot(
        ["event_id", "predicted_class"], list(CLASSES), "class_name", "score"
    )
    return unpivoted.selectExpr(
        "event_id",
        "class_name",
        "score",
        "class_name = predicted_class AS is_predicted",
    )


def find_inconsistent_events(
    events: DataFrame, sum_tolerance: float = 0.001
) -> DataFrame:
    """Return events whose probabilities, class and confidence are inconsistent, which schema validation misses."""
    acoustic, electric, other = [
        F.col(f"all_class_probabilities.{name}") for name in CLASSES
    ]
    expected_confidence = scores.value_for_class(
        "predicted_class", [acoustic, electric]
    )
    flags = deduplicate_events(
        events,
        "model_version",
        (F.abs(acoustic + electric + other - 1) > sum_tolerance).alias("bad_sum"),
        (F.col("predicted_class") != scores.top_class([acoustic, electric])).alias(
            "bad_class"
        ),
        (F.abs(F.col("confidence_score") - expected_confidence) > 1e-9).alias(
            "bad_confidence"
        ),
    )
    return flags.filter("bad_sum OR bad_class OR bad_confidence")


def first_event_per_image(events: DataFrame) -> DataFrame:
    """Return the earliest event for each image, with the image's event and session counts."""
    columns = [
        CAPTURE_TIME_COLUMN,
        "model_version",
        "predicted_class",
        "confidence_score",
    ]
    per_image = (
        deduplicate_events(events, "image_hash", "session_id", *columns)
        .groupBy("image_hash")
        .agg(
            F.min(F.struct(CAPTURE_TIME_COLUMN, "event_id", *columns[1:])).alias(
                "first"
            ),
            F.count("*").alias("n_events"),
            F.count_distinct("session_id").alias("n_sessions"),
        )
    )
    return per_image.select(
        "image_hash",
        *[f"first.{name}" for name in ["event_id", *columns]],
        "n_events",
        "n_sessions",
    )


def session_aggregates() -> list[Column]:
    """Return the session aggregates that can be updated incrementally. They require `SESSION_COLUMNS`."""
    return [
        F.min(CAPTURE_TIME_COLUMN).alias("first_at"),
        F.max(CAPTURE_TIME_COLUMN).alias("last_at"),
        F.avg("confidence_score").alias("mean_confidence"),
        F.max("inference_latency_ms").alias("max_latency_ms"),
        F.max(F.struct(CAPTURE_TIME_COLUMN, "event_id", "predicted_class"))[
            "predicted_class"
        ].alias("last_class"),
    ]


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per session, regardless of inactivity gaps."""
    return (
        deduplicate_events(events, "image_hash", *SESSION_COLUMNS)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("image_hash").alias("n_images"),
            F.count_if(F.col("predicted_class") == "electric").alias("n_electric"),
            *session_aggregates(),
        )
    )


def metrics_by_field(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute event count, confidence and latency for each value of each field, in a single pass."""
    measures = ["confidence_score", "inference_latency_ms"]
    string_values = [
        F.expr(f"coalesce(string({name}), 'unknown') AS value_{i}")
        for i, name in enumerate(fields)
    ]
    stack_args = [
        column
        for i, name in enumerate(fields)
        for column in (F.lit(name), F.col(f"value_{i}"))
    ]
    return (
        deduplicate_events(events, *measures, *string_values)
        .select(
            F.stack(F.lit(len(fields)), *stack_args).alias("field_name", "field_value"),
            *measures,
        )
        .groupBy("field_name", "field_value")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("confidence_score").alias("mean_confidence"),
            F.avg("inference_latency_ms").alias("mean_latency_ms"),
            F.max("inference_latency_ms").alias("max_latency_ms"),
        )
    )


def latency_percentiles(
    events: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate latency percentiles and the exact maximum per model version and UTC day."""
    latency = "inference_latency_ms"
    summary = (
        deduplicate_events(events, "model_version", capture_day(), latency)
        .groupBy("model_version", "day")
        .agg(
            F.count("*").alias("n_events"),
            F.percentile_approx(
                latency, [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
            ).alias("found"),
            F.max(latency).alias("max_ms"),
        )
    )
    percentiles = [
        F.col("found")[i].alias(f"p{percent}_ms") for i, percent in enumerate(percents)
    ]
    return summary.select("model_version", "day", "n_events", *percentiles, "max_ms")


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct images and sessions per UTC day and over a trailing seven-day window.

    Only HyperLogLog sketches are shuffled. A weekly sketch is the union of its daily sketches, and duplicate events
    don't affect a sketch.
    """
    id_columns = {"images": "image_hash", "sessions": "session_id"}
    partial = events.groupBy(capture_day(), merge_group(events)).agg(
        *[
            F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ]
    )
    daily = partial.groupBy("day").agg(
        *[F.hll_union_agg(name).alias(name) for name in id_columns]
    )
    exploded = daily.withColumn("age", F.explode(F.lit(list(range(WINDOW_DAYS)))))
    weekly = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        *[
            F.expr(
                f"max(hll_sketch_estimate({name})) FILTER (WHERE age = 0) AS day_{name}"
            )
            for name in id_columns
        ],
        *[
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS week_{name}")
            for name in id_columns
        ],
    )
    return weekly.filter("day_images IS NOT NULL")


def find_frequent_images(events: DataFrame, min_share: float) -> DataFrame:
    """Return the images that account for at least `min_share` of all events, using exact counts."""
    counts = (
        deduplicate_events(events, "image_hash")
        .groupBy("image_hash")
        .agg(F.count("*").alias("n_events"))
    )
    shares = counts.withColumn(
        "share", F.col("n_events") / counts.agg(F.sum("n_events")).scalar()
    )
    return shares.filter(F.col("share") >= min_share)


def version_agreement(events: DataFrame) -> DataFrame:
    """Compute pairwise agreement between model versions on the images both scored, using their latest predictions.

    Each image is reduced to a pattern of predictions, one per version. Images are then counted by pattern, so version
    pairs are generated once per pattern rather than once per image.
    """
    latest_predictions = events.groupBy("image_hash", "model_version").agg(
        F.max(F.struct(CAPTURE_TIME_COLUMN, "event_id", "predicted_class"))[
            "predicted_class"
        ].alias("verdict")
    )
    pattern = F.sort_array(F.collect_list(F.struct("model_version", "verdict")))
    per_image = latest_predictions.groupBy("image_hash").agg(pattern.alias("pattern"))
    pattern_counts = (
        per_image.filter("size(pattern) > 1")
        .groupBy("pattern")
        .agg(F.count("*").alias("n"))
    )
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(pattern) AS (place, a)"
    ).selectExpr("n", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b")
    acoustic, electric = LABELS
    return pairs.groupBy(
        F.col("a.model_version").alias("version_a"),
        F.col("b.model_version").alias("version_b"),
    ).agg(
        F.sum("n").alias("n_shared"),
        F.expr(
            f"sum(if(a.verdict = '{acoustic}' AND b.verdict = '{electric}', n, 0)) AS n_to_electric"
        ),
        F.expr(
            f"sum(if(a.verdict = '{electric}' AND b.verdict = '{acoustic}', n, 0)) AS n_to_acoustic"
        ),
        F.expr("sum(if(a.verdict = b.verdict, n, 0)) / sum(n) AS agreement"),
    )


def merge_report(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Summarize the merge of logged events into stored events per UTC day. Stored events take precedence."""
    payload = F.struct(capture_day(), "confidence_score")
    joined = deduplicate_events(stored, payload.alias("stored")).join(
        deduplicate_events(logged, payload.alias("logged")), "event_id", "full"
    )
    merged = joined.withColumn("kept", F.coalesce("stored", "logged"))
    return merged.groupBy("kept.day").agg(
        F.count("stored").alias("n_stored"),
        F.expr("count_if(stored IS NOT NULL AND logged IS NOT NULL) AS n_matched"),
        F.expr("count_if(stored IS NULL) AS n_added"),
        F.avg("kept.confidence_score").alias("mean_confidence"),
    )
