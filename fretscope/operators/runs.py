"""Training run metrics, computed from raw model outputs on held-out images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.domain import LABELS
from fretscope.functions import scores
from fretscope.operators.joins import skew_safe_join
from fretscope.operators.ordering import (
    first_per_key,
    with_running_sums,
    with_range_slice,
)

EPOCH_KEY = ("run_id", "epoch", "split")

_RUN_SETTING_COLUMNS = ("run_status", "learning_rate", "batch_size", "weight_decay")
_CONFUSION_CONDITIONS = {
    "tp": "is_electric AND margin > 0",
    "fp": "NOT is_electric AND margin > 0",
    "fn": "is_electric AND margin <= 0",
    "tn": "NOT is_electric AND margin <= 0",
}
RUN_METRICS = (
    "epoch",
    *_CONFUSION_CONDITIONS,
    "accuracy",
    "precision_electric",
    "recall_electric",
    "loss",
)


def join_outputs_with_truth(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate outputs and add the ground truth `is_electric` and `margin` (electric minus acoustic logit).

    The margin is null, marking the output unusable, unless it has two finite logits and its image is in the catalog.
    """
    margin = F.when(
        scores.is_finite_vector("logits", len(LABELS)),
        F.expr("double(get(logits, 1)) - get(logits, 0)"),
    )
    deduplicated = outputs.select(
        "output_id", *EPOCH_KEY, "image_id", margin.alias("margin")
    ).distinct()
    ground_truth = catalog.selectExpr(
        "id AS image_id", "label = 'electric' AS is_electric"
    )
    return skew_safe_join(
        deduplicated, ground_truth, ["image_id"], keys_from=outputs
    ).selectExpr(
        *EPOCH_KEY, "is_electric", "if(is_electric IS NULL, NULL, margin) AS margin"
    )


def epoch_metrics(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, confusion matrix, accuracy and loss per run, epoch and split. Electric is the positive class."""
    true_class_probability = F.expr("1 / (1 + exp(if(is_electric, -margin, margin)))")
    aggregated = (
        join_outputs_with_truth(outputs, catalog)
        .groupBy(*EPOCH_KEY)
        .agg(
            F.count("margin").alias("n_usable"),
            F.expr("count_if(margin IS NULL) AS n_unusable"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _CONFUSION_CONDITIONS.items()
            ],
            F.avg(scores.clipped_log_loss(true_class_probability)).alias("loss"),
        )
    )
    return aggregated.selectExpr(
        "*",
        "try_divide(tp + tn, n_usable) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_electric",
        "try_divide(tp, tp + fn) AS recall_electric",
    )


def best_per_dataset(
    runs: DataFrame, outputs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Select the best finished run and epoch per dataset version by validation accuracy, never by test accuracy."""
    metrics = epoch_metrics(outputs, catalog)
    epochs = metrics.groupBy("run_id", "epoch").agg(
        F.expr("max(accuracy) FILTER (WHERE split = 'val') AS val_accuracy"),
        F.expr("max(accuracy) FILTER (WHERE split = 'test') AS test_accuracy"),
    )
    finished = runs.filter("run_status = 'FINISHED' AND dataset_version IS NOT NULL")
    candidates = epochs.filter("val_accuracy IS NOT NULL").join(finished, "run_id")
    best = first_per_key(
        candidates, ["dataset_version"], [F.desc("val_accuracy"), "run_id", "epoch"]
    )
    return best.select(
        "dataset_version",
        "run_id",
        "epoch",
        "learning_rate",
        "batch_size",
        "val_accuracy",
        "test_accuracy",
    )


def final_metrics(
    runs: DataFrame, outputs: DataFrame, catalog: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return each run with its dataset size and the `RUN_METRICS` of its last epoch with usable validation outputs."""
    epochs = epoch_metrics(outputs.filter("split = 'val'"), catalog).filter(
        "n_usable > 0"
    )
    last_epochs = first_per_key(epochs, ["run_id"], [F.desc("epoch")]).select(
        "run_id", *RUN_METRICS
    )
    dataset_sizes = manifests.groupBy("dataset_version").agg(
        F.count("*").alias("manifest_rows")
    )
    enriched = runs.join(dataset_sizes, "dataset_version", "left").join(
        last_epochs, "run_id", "left"
    )
    return enriched.fillna(0, ["manifest_rows", *_CONFUSION_CONDITIONS])


def to_run_log(run_metrics: DataFrame) -> DataFrame:
    """Convert `final_metrics` output to the run log schema. dataset_state flags a missing or unknown dataset version."""
    settings_sql = ", ".join(
        f"'{name}', string({name})" for name in _RUN_SETTING_COLUMNS
    )
    metrics_sql = ", ".join(f"'val_{name}', double({name})" for name in RUN_METRICS)
    return run_metrics.selectExpr(
        "string(run_id) AS run_id",
        "started_at",
        "dataset_version",
        """CASE WHEN dataset_version IS NULL THEN 'missing'
                WHEN manifest_rows = 0 THEN 'unknown'
                ELSE 'known' END AS dataset_state""",
        f"map_filter(map({settings_sql}), (name, value) -> value IS NOT NULL) AS settings",
        f"map_filter(map({metrics_sql}), (name, value) -> value IS NOT NULL) AS metrics",
    )


def roc_auc(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run, epoch and split, without materializing positive-negative pairs.

    Each electric output outranks the acoustic outputs with a lower margin, which are counted by a running sum over the
    distinct margins. That sum is range partitioned, so a large run isn't sorted in a single task.
    """
    per_margin = (
        join_outputs_with_truth(outputs, catalog)
        .filter("margin IS NOT NULL")
        .groupBy(*EPOCH_KEY, "margin")
        .agg(
            F.count_if("is_electric").alias("electric"),
            F.expr("count_if(NOT is_electric) AS acoustic"),
        )
    )
    sliced = with_range_slice(per_margin, [*EPOCH_KEY, "margin"])
    cumulative = with_running_sums(
        sliced, EPOCH_KEY, ["margin"], acoustic_so_far="acoustic"
    )
    mann_whitney_u = F.expr("sum(electric * (acoustic_so_far - acoustic / 2))")
    return cumulative.groupBy(*EPOCH_KEY).agg(
        F.sum("electric").alias("n_electric"),
        F.sum("acoustic").alias("n_acoustic"),
        F.try_divide(
            mann_whitney_u, F.expr("double(sum(electric)) * sum(acoustic)")
        ).alias("auc"),
    )
