"""Classifier training and evaluation. Only model weights and small aggregates are collected to the driver."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fretscope.domain import SPLITS
from fretscope.functions import scores
from fretscope.models.networks import LinearHead
from fretscope.operators.datasets import compute_fingerprints
from fretscope.operators.joins import broadcast_if_small
from fretscope.session import get_parallelism

# The solver runs dozens of iterations, so overhead dominates for tasks with fewer rows than this.
_MIN_ROWS_PER_TASK = 4000


def filter_labelled(
    rows: DataFrame, classes: Sequence[str], splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the rows whose `label` is in `classes` and whose `split` is in `splits`."""
    return rows.filter(F.col("label").isin(*classes) & F.col("split").isin(*splits))


def with_balanced_weights(rows: DataFrame, *columns: str) -> DataFrame:
    """Add an inverse-frequency `weight` so that each group of `columns` has equal total weight in the train split."""
    group_counts_df = (
        rows.filter("split = 'train' AND features IS NOT NULL")
        .groupBy(*columns)
        .count()
    )
    return rows.join(
        broadcast_if_small(group_counts_df.selectExpr(*columns, "1 / count AS weight")),
        list(columns),
        "left",
    )


def _class_index(classes: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(classes)), F.col("label")) - 1


class TrainingSet(NamedTuple):
    """A DataFrame with `split` and `label` columns, plus summary statistics for its labelled rows."""

    rows: DataFrame
    classes: Sequence[str]
    fingerprint: str
    n_train: int
    n_val: int
    has_every_class: bool


def summarize_training_set(
    rows: DataFrame, classes: Sequence[str], identity: str, input_col: str = "features"
) -> TrainingSet:
    """Count rows with a non-null `input_col`, and fingerprint the `identity`, label and split of all labelled rows."""
    is_train, is_val = (
        F.col(input_col).isNotNull() & (F.col("split") == split)
        for split in ("train", "val")
    )
    class_count_cols = [
        F.count_if(is_train & (F.col("label") == name)).alias(name) for name in classes
    ]
    aggregations = [*class_count_cols, F.count_if(is_val).alias("n_val")]
    summary = compute_fingerprints(
        filter_labelled(rows, classes), [identity, "label", "split"], (), *aggregations
    ).first()
    class_counts = [summary[name] for name in classes]
    return TrainingSet(
        rows,
        classes,
        summary.fingerprint,
        sum(class_counts),
        summary.n_val,
        all(class_counts),
    )


def fit_head(
    data: TrainingSet,
    version: str,
    weight_decay: float,
    standardize: bool,
    tolerance: float,
) -> LinearHead:
    """Fit an MLlib logistic regression on the `features` of the train split.

    Minimises the mean log loss plus an L2 penalty of weight_decay / 2 times the sum of squared weights. With
    `standardize`, the penalty applies as if each feature had unit variance. An optional `weight` column provides
    sample weights.
    """
    sample_weight = F.col("weight") if "weight" in data.rows.columns else F.lit(1.0)
    train_df = (
        filter_labelled(data.rows, data.classes, ["train"])
        .filter("features IS NOT NULL")
        .select(
            array_to_vector(F.col("features")),
            _class_index(data.classes),
            sample_weight,
        )
        .toDF("features", "label", "weight")
    )
    target_partitions = 1 + data.n_train // _MIN_ROWS_PER_TASK
    if target_partitions < get_parallelism(train_df.sparkSession):
        train_df = train_df.repartition(target_partitions)
    family = "binomial" if len(data.classes) == 2 else "multinomial"
    estimator = LogisticRegression(
        family=family,
        regParam=weight_decay,
        standardization=standardize,
        weightCol="weight",
    )
    model = estimator.setTol(tolerance).setMaxIter(1000).fit(train_df)
    weight = model.coefficientMatrix.toArray()
    bias = model.interceptVector.toArray()
    if family == "binomial":
        weight = np.concatenate([-weight, weight]) / 2
        bias = np.concatenate([-bias, bias]) / 2
    return LinearHead(version, weight, bias)


def held_out_metrics(
    logits_df: DataFrame, classes: Sequence[str]
) -> dict[str, dict[str, float]]:
    """Compute metrics such as val_recall_electric per model_version from (model_version, split, label, logits).

    The input is aggregated to one row per confusion matrix cell before it is collected.
    """
    probabilities = scores.softmax("logits", len(classes))
    loss = scores.clipped_log_loss(
        scores.value_for_class("label", probabilities, classes)
    )
    cells = (
        filter_labelled(logits_df, classes)
        .filter("logits IS NOT NULL")
        .groupBy(
            "model_version",
            "split",
            "label",
            scores.top_class(probabilities, classes).alias("predicted"),
        )
        .agg(F.count("*").alias("n"), F.sum(loss).alias("loss"))
        .collect()
    )
    metrics: dict[str, dict[str, float]] = {}
    for version, split in {(cell.model_version, cell.split) for cell in cells}:
        split_metrics = _metrics_from_confusion(
            [
                cell
                for cell in cells
                if (cell.model_version, cell.split) == (version, split)
            ],
            classes,
        )
        metrics.setdefault(version, {}).update(
            {f"{split}_{name}": value for name, value in split_metrics.items()}
        )
    return metrics


def _metrics_from_confusion(
    cells: list[Row], classes: Sequence[str]
) -> dict[str, float]:
    counts = dict.fromkeys(product(classes, classes), 0) | {
        (cell.label, cell.predicted): cell.n for cell in cells
    }
    n = sum(counts.values())
    metrics = {
        f"{actual}_as_{predicted}": float(count)
        for (actual, predicted), count in counts.items()
    }
    metrics |= {"n": float(n), "loss": sum(cell.loss for cell in cells) / n}
    metrics["accuracy"] = sum(counts[name, name] for name in classes) / n
    for name in classes:
        if n_predicted := sum(counts[actual, name] for actual in classes):
            metrics[f"precision_{name}"] = counts[name, name] / n_predicted
        if n_actual := sum(counts[name, predicted] for predicted in classes):
            metrics[f"recall_{name}"] = counts[name, name] / n_actual
    return metrics
