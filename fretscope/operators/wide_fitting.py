"""Binary logistic regression on high-dimensional datasets that do not fit in executor memory.

MLlib caches every vector as doubles and makes on the order of a hundred passes, so it is used only to warm-start from
a sample. A few quasi-Newton steps, one scan each, then minimise the loss over the full dataset.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.models.networks import LinearHead
from fretscope.operators import training
from fretscope.scratch import checkpoint
from fretscope.shipping import ship_package

# Approximate sample sizes for the warm start and the Hessian. They affect the iteration count, not the optimum.
_STARTING_EXAMPLES = 20_000
_CURVATURE_EXAMPLES = 50_000

_MAX_SCANS = 1000
_SAMPLING_RANGE = 2**40


def fit_packed_head(
    examples_df: DataFrame,
    classes: Sequence[str],
    version: str,
    weight_decay: float,
    tolerance: float,
) -> LinearHead:
    """Fit a head on persisted (label, features) rows whose features are packed float32 bytes.

    Equivalent to `training.fit_head` without standardization and with balanced class weights.
    """
    spark = examples_df.sparkSession
    ship_package(spark.sparkContext)
    class_counts = dict(examples_df.groupBy("label").count().collect())
    n_examples = sum(class_counts.values())
    is_positive = F.col("label") == classes[1]
    class_size = F.when(is_positive, class_counts.get(classes[1], 1)).otherwise(
        class_counts.get(classes[0], 1)
    )

    def compute_sample_weight(sample_size: int) -> Column:
        """Return inverse-probability weights for a class-balanced sample of about `sample_size` rows, 0 elsewhere."""
        sampling_rate = (
            F.lit(1.0)
            if n_examples <= sample_size
            else F.least(F.lit(1.0), sample_size / 2 / class_size)
        )
        is_sampled = (
            F.pmod(F.xxhash64("features"), F.lit(_SAMPLING_RANGE))
            < sampling_rate * _SAMPLING_RANGE
        )
        return F.when(is_sampled, 1 / (class_size * sampling_rate)).otherwise(0.0)

    @F.arrow_udf(schemas.FLOAT_ARRAY)
    def unpack_features(features: pa.Array) -> pa.Array:
        return pa.array(list(_decode_feature_matrix(features)), pa.list_(pa.float32()))

    sample_df = examples_df.withColumn(
        "weight", compute_sample_weight(_STARTING_EXAMPLES)
    ).filter("weight > 0")
    sample_df = checkpoint(
        sample_df.withColumns(
            {"features": unpack_features("features"), "split": F.lit("train")}
        )
    )
    training_set = training.summarize_training_set(
        sample_df, classes, "label", "weight"
    )
    if training_set.has_every_class:
        head = training.fit_head(
            training_set, version, weight_decay, standardize=False, tolerance=tolerance
        )
    else:
        head = LinearHead(
            version, np.zeros((2, len(examples_df.first().features) // 4)), np.zeros(2)
        )
    if n_examples <= _STARTING_EXAMPLES:
        return head

    weight_cols = (0.5 / class_size).alias("weight"), (
        compute_sample_weight(_CURVATURE_EXAMPLES) / 2
    ).alias("curvature_weight")
    weighted_df = examples_df.select(
        "features", is_positive.cast("double").alias("target"), *weight_cols
    )
    initial_point = np.append(
        head.weight[1] - head.weight[0], head.bias[1] - head.bias[0]
    )
    l2_penalty = np.append(np.full(len(initial_point) - 1, weight_decay), 0)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        (sums,) = _summed(
            weighted_df.drop("curvature_weight"), point, _loss_and_gradient
        )
        return sums[0] + l2_penalty @ point**2 / 2, sums[1:] + l2_penalty * point

    hessian_sample_df = weighted_df.selectExpr(
        "features", "target", "curvature_weight AS weight"
    ).filter("weight > 0")
    hessian = _summed(
        hessian_sample_df.coalesce(spark.sparkContext.defaultParallelism),
        initial_point,
        _compute_hessian,
    )
    optimum = _minimize_bfgs(
        objective, initial_point, hessian + np.diag(l2_penalty + 1e-9), tolerance
    )
    return replace(
        head,
        weight=np.outer([-0.5, 0.5], optimum[:-1]),
        bias=np.array([-0.5, 0.5]) * optimum[-1],
    )


def _minimize_bfgs(
    objective: Callable, point: np.ndarray, hessian: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run BFGS with backtracking line search until the predicted relative loss decrease is within `tolerance`."""
    (loss, gradient), step_size = objective(point), 1.0
    for _ in range(_MAX_SCANS):
        step = -step_size * np.linalg.solve(hessian, gradient)
        if -gradient @ step / 2 <= tolerance * loss:
            return point + step
        new_loss, new_gradient = objective(point + step)
        if new_loss > loss + 1e-4 * gradient @ step:
            step_size /= 2
            continue
        grad_diff = new_gradient - gradient
        predicted_diff = hessian @ step
        hessian = (
            hessian
            + np.outer(grad_diff, grad_diff) / (grad_diff @ step)
            - np.outer(predicted_diff, predicted_diff) / (predicted_diff @ step)
        )
        point = point + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    raise ArithmeticError(f"the fit did not settle in {_MAX_SCANS} scans")


def _summed(rows: DataFrame, point: np.ndarray, measure: Callable) -> np.ndarray:
    """Apply `measure` to each batch of (features, target, weight) and its log odds, and sum the resulting matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            inputs = np.ones((len(batch), len(point)))
            inputs[:, :-1] = _decode_feature_matrix(batch["features"])
            sums += measure(
                inputs,
                inputs @ point,
                batch["target"].to_numpy(),
                batch["weight"].to_numpy(),
            )
        if np.ndim(sums):
            yield pa.record_batch([np.arange(len(sums)), list(sums)], ["line", "sums"])

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    matrix_rows = (
        rows.mapInArrow(sum_partition, "line long, sums array<double>")
        .groupBy("line")
        .agg(vector_sum)
        .toArrow()
    )
    return np.stack(matrix_rows.sort_by("line")["sums"].to_numpy())


def _loss_and_gradient(
    inputs: np.ndarray, odds: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    residuals = (1 + np.tanh(odds / 2)) / 2 - targets
    return np.append(
        weights @ (np.logaddexp(0, odds) - targets * odds),
        (weights * residuals) @ inputs,
    )[None]


def _compute_hessian(
    inputs: np.ndarray, odds: np.ndarray, _targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scaled = inputs * np.sqrt(weights * (1 - np.tanh(odds / 2) ** 2) / 4)[:, None]
    return scaled.T @ scaled


def _decode_feature_matrix(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(
        len(features), -1
    )
