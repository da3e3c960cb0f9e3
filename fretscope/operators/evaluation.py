"""Evaluate deployed models against the ground-truth labels in the catalog."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.domain import LABELS
from fretscope.functions import scores
from fretscope.operators.events import deduplicate_events
from fretscope.operators.ordering import top_n_per_key


def get_ground_truth(catalog: DataFrame) -> DataFrame:
    """Return (image_hash, truth, catalog_id) for images whose records all have the same label."""
    truth = F.coalesce(
        *[F.when(F.every(F.col("label") == label), label) for label in LABELS]
    )
    per_image = catalog.groupBy("image_hash").agg(
        truth.alias("truth"), F.min("id").alias("catalog_id")
    )
    return per_image.filter("image_hash IS NOT NULL AND truth IS NOT NULL")


def _aggregate_with_ground_truth(
    unique_events: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Compute the count `n` and `aggregates` per version, image and `keys`, then join the ground-truth label.

    Aggregating before the join reduces a hot image to a few rows, which avoids skew.
    """
    per_image = unique_events.groupBy("model_version", "image_hash", *keys).agg(
        F.count("*").alias("n"), *aggregates
    )
    return per_image.join(get_ground_truth(catalog), "image_hash")


def _confusion_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per version, with a {truth}_as_{predicted} column for each confusion matrix cell."""
    unique_events = deduplicate_events(
        events, "model_version", "image_hash", "predicted_class"
    )
    cell_exprs = [
        F.expr(
            f"sum(if(truth = '{truth}' AND predicted_class = '{predicted}', n, 0)) AS {truth}_as_{predicted}"
        )
        for truth, predicted in product(LABELS, LABELS)
    ]
    return (
        _aggregate_with_ground_truth(unique_events, catalog, ["predicted_class"])
        .groupBy("model_version")
        .agg(*cell_exprs)
    )


def confusion_matrix(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events per version, true class and predicted class, including zero counts."""
    cell_exprs = [
        f"'{truth}', '{predicted}', {truth}_as_{predicted}"
        for truth, predicted in product(LABELS, LABELS)
    ]
    return _confusion_counts(events, catalog).selectExpr(
        "model_version",
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (truth, predicted_class, n_events)",
    )


def class_metrics(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute precision and recall per version and class, and overall accuracy per version."""
    class_exprs = ", ".join(
        f"'{label}', {label}_as_{label} + {label}_as_{other}, {label}_as_{label} + {other}_as_{label}, {label}_as_{label}"
        for label, other in (LABELS, LABELS[::-1])
    )
    counts = _confusion_counts(events, catalog).selectExpr(
        "model_version",
        f"stack(2, {class_exprs}) AS (class_name, n_true, n_predicted, n_correct)",
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS class_precision",
        "try_divide(n_correct, n_true) AS class_recall",
        "sum(n_correct) OVER (PARTITION BY model_version) / sum(n_true) OVER (PARTITION BY model_version) AS accuracy",
    )


def log_loss(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean negative log-likelihood of the true class per version."""
    unique_events = deduplicate_events(
        events,
        "model_version",
        "image_hash",
        *[f"all_class_probabilities.{label}" for label in LABELS],
    )
    per_class_losses = [
        F.sum(scores.clipped_log_loss(F.col(label))).alias(label) for label in LABELS
    ]
    loss = scores.value_for_class("truth", [F.col(label) for label in LABELS])
    return (
        _aggregate_with_ground_truth(unique_events, catalog, [], *per_class_losses)
        .groupBy("model_version")
        .agg(F.sum("n").alias("n_events"), (F.sum(loss) / F.sum("n")).alias("log_loss"))
    )


def calibration(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare mean confidence with observed accuracy per version and confidence band (width 0.1)."""
    unique_events = deduplicate_events(
        events, "model_version", "image_hash", "predicted_class", "confidence_score"
    )
    banded = unique_events.withColumn(
        "band", scores.confidence_band("confidence_score")
    )
    band_stats = (
        _aggregate_with_ground_truth(
            banded,
            catalog,
            ["band", "predicted_class"],
            F.sum("confidence_score").alias("total"),
        )
        .groupBy("model_version", "band")
        .agg(
            F.sum("n").alias("n_events"),
            F.expr("sum(total) / sum(n) AS mean_confidence"),
            F.expr("sum(if(predicted_class = truth, n, 0)) / sum(n) AS accuracy"),
        )
    )
    share_expr = "n_events / sum(n_events) OVER (PARTITION BY model_version) AS share"
    return band_stats.selectExpr(
        "model_version", "band", "n_events", share_expr, "mean_confidence", "accuracy"
    )


def top_confident_errors(
    events: DataFrame, catalog: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` misclassified images with the highest confidence for each version."""
    unique_events = deduplicate_events(
        events, "model_version", "image_hash", "predicted_class", "confidence_score"
    )
    labelled = _aggregate_with_ground_truth(
        unique_events,
        catalog,
        ["predicted_class"],
        F.max("confidence_score").alias("max_confidence"),
    )
    errors = labelled.filter("predicted_class != truth")
    top_errors = top_n_per_key(
        errors,
        ["model_version"],
        [F.desc("max_confidence"), "image_hash"],
        top_n,
        "position",
    )
    return top_errors.selectExpr(
        "model_version",
        "position",
        "image_hash",
        "catalog_id",
        "truth",
        "max_confidence",
        "n AS n_errors",
    )
