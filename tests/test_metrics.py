"""Tests for edge cases in event and run metrics, and for the error bounds of approximate metrics."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

from fretscope import schemas
from fretscope.operators import drift, evaluation, events, runs
from fretscope.queries import events as queries
from fretscope.sources.tables import create_small_df
from tests.helpers import (
    at,
    event,
    get_final_plan,
    collect_by_key,
    record,
    collect_rows,
    read_stored_rows,
    make_uuid,
)


def table(spark, rows):
    return create_small_df(spark, rows, schemas.STORED_EVENTS)


def test_rolling_window_includes_both_bounds_and_ties(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        event(
            i,
            at(
                days=rng.choice([0, 3, 7, 14, -30_000]),
                microseconds=rng.choice([-1, 0, 0, 1, 2**26]),
            ),
            model_version=rng.choice(["beta", "Beta"]),
            confidence_score=rng.random(),
        )
        for i in range(150)
    ]
    rolling_stats = collect_by_key(
        drift.per_event_rolling_mean(table(spark, rows + rows[:40])),
        "event_id",
        "rolling_n",
        "rolling_mean",
    )
    for row in rows:
        window_scores = [
            other["confidence_score"]
            for other in rows
            if other["model_version"] == row["model_version"]
            and 0
            <= (
                row["image_capture_timestamp"] - other["image_capture_timestamp"]
            ).total_seconds()
            <= 168 * 3600
        ]
        assert rolling_stats[row["event_id"]] == (
            len(window_scores),
            pytest.approx(sum(window_scores) / len(window_scores), rel=1e-12),
        )


def test_alert_episodes_span_days_without_events(spark):
    confidence_by_day = {0: 0.5, 20: 0.4, 40: 0.84, 60: 0.7}
    trend_df = drift.daily_trend(
        table(
            spark,
            [
                event(day, at(days=day), confidence_score=confidence)
                for day, confidence in confidence_by_day.items()
            ],
        )
    )
    episodes = collect_by_key(
        drift.alert_episodes(trend_df, "model_version"),
        "first_day",
        "n_days",
        "lowest_mean",
        "recovered_on",
    )
    assert episodes == {
        at(days=0).date(): (2, 0.4, at(days=40).date()),
        at(days=60).date(): (1, 0.7, None),
    }


def test_timestamp_ties_are_broken_by_event_id(spark):
    tied_df = table(
        spark,
        [
            event(2, image_hash="h", predicted_class="electric"),
            *[event(1, image_hash="h")] * 3,
        ],
    )
    assert collect_by_key(
        events.first_event_per_image(tied_df), "event_id", "n_events", "n_sessions"
    ) == {make_uuid(1): (2, 1)}
    assert collect_by_key(
        events.summarize_sessions(tied_df), "last_class", "n_events", "n_images"
    ) == {"electric": (2, 1)}


def test_evaluation_includes_only_unambiguously_labelled_images(spark):
    labels = [
        ("sure", "electric"),
        ("sure", "electric"),
        ("disputed", "electric"),
        ("disputed", "acoustic"),
        (None, "acoustic"),
    ]
    catalog_df = create_small_df(
        spark,
        [
            record(id=i, image_hash=h, label=label)
            for i, (h, label) in enumerate(labels)
        ],
        schemas.CATALOG,
    )
    one_hot_probabilities = {"acoustic": 1.0, "electric": 0.0, "not_guitar": 0.0}
    hashes = ["sure", "SURE", "disputed"]
    events_df = table(
        spark,
        [
            event(i, image_hash=h, all_class_probabilities=one_hot_probabilities)
            for i, h in enumerate(hashes)
        ]
        * 2,
    )
    assert collect_by_key(
        evaluation.log_loss(events_df, catalog_df), "n_events", "log_loss"
    ) == {1: pytest.approx(-math.log(1e-15))}
    assert sorted(
        row["n_events"]
        for row in collect_rows(evaluation.confusion_matrix(events_df, catalog_df))
    ) == [0, 0, 0, 1]
    metrics_by_class = collect_by_key(
        evaluation.class_metrics(events_df, catalog_df),
        "class_name",
        "class_precision",
        "class_recall",
    )
    assert metrics_by_class == {"acoustic": (0.0, None), "electric": (None, 0.0)}


def test_auc_matches_pairwise_concordance(spark, as_on_a_cluster):
    rng = random.Random(0)
    labels = [rng.choice(["acoustic", "electric"]) for _ in range(300)]
    margins = [
        rng.choice([0.0, -0.0, 3e38, rng.randrange(-40, 40) / 4]) for _ in labels
    ]
    outputs = [
        {
            "output_id": i,
            "run_id": 1,
            "epoch": 1,
            "image_id": i,
            "split": "val",
            "logits": [0.0, margin],
        }
        for i, margin in enumerate(margins)
    ]
    catalog_df = create_small_df(
        spark,
        [record(id=i, label=label) for i, label in enumerate(labels)],
        schemas.CATALOG,
    )
    electric_margins, acoustic_margins = (
        [m for m, label in zip(margins, labels) if label == class_name]
        for class_name in ("electric", "acoustic")
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos, neg in product(electric_margins, acoustic_margins)
    ]
    (row,) = collect_rows(
        runs.roc_auc(
            create_small_df(spark, outputs + outputs[:50], schemas.RUN_OUTPUTS),
            catalog_df,
        )
    )
    assert row["auc"] == pytest.approx(sum(pair_scores) / len(pair_scores), rel=1e-12)


def test_daily_trend_prunes_unused_columns(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    expected_columns = "event_id:string,image_capture_timestamp:timestamp,model_version:string,confidence_score:double"
    assert f"ReadSchema: struct<{expected_columns}>" in get_final_plan(
        queries.rolling_confidence_daily(spark, data_dir)
    )


def test_rolling_window_scans_events_once(spark, data_dir, as_on_a_cluster):
    assert (
        get_final_plan(queries.rolling_confidence_7d(spark, data_dir)).count("FileScan")
        == 1
    )


@pytest.fixture(scope="module")
def many_events(data_root) -> list[dict]:
    return list(
        {
            row["event_id"]: row
            for row in read_stored_rows(f"{data_root}/sf0.1", "inference_events")
        }.values()
    )


def test_latency_percentiles_are_within_rank_error_bound(spark, data_root, many_events):
    latencies_by_group = defaultdict(list)
    for row in sorted(many_events, key=lambda row: row["inference_latency_ms"]):
        latencies_by_group[
            row["model_version"], row["image_capture_timestamp"].date()
        ].append(row["inference_latency_ms"])
    actual = collect_rows(queries.latency_percentiles(spark, f"{data_root}/sf0.1"))
    assert len(actual) == len(latencies_by_group)
    for row in actual:
        latencies = latencies_by_group[row["model_version"], row["day"]]
        assert (row["n_events"], row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            ranks = range(
                bisect_left(latencies, row[f"p{percentile}_ms"]) + 1,
                bisect_right(latencies, row[f"p{percentile}_ms"]) + 1,
            )
            assert min(
                abs(rank - percentile / 100 * len(latencies)) for rank in ranks
            ) <= 1 + 0.002 * len(latencies)


def test_approximate_distinct_counts_are_within_tolerance(
    spark, data_root, many_events
):
    events_by_day = defaultdict(list)
    for row in many_events:
        events_by_day[row["image_capture_timestamp"].date()].append(row)
    actual = collect_by_key(
        queries.distinct_images_and_sessions(spark, f"{data_root}/sf0.1"), "day"
    )
    assert set(actual) == set(events_by_day)
    window_days = {"day": 1, "week": 7}
    metric_columns = {"images": "image_hash", "sessions": "session_id"}
    for day, window, metric in product(events_by_day, window_days, metric_columns):
        distinct_values = {
            row[metric_columns[metric]]
            for other_day in events_by_day
            if 0 <= (day - other_day).days < window_days[window]
            for row in events_by_day[other_day]
        }
        assert actual[day][f"{window}_{metric}"] == pytest.approx(
            len(distinct_values), rel=0.02
        )
