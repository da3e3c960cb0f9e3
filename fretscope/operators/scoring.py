"""Model inference on images and feature vectors. Logits are computed in Python; post-processing uses Spark SQL."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import LABELS
from fretscope.functions import scores
from fretscope.imaging.pictures import map_images
from fretscope.imaging.tensors import pool, to_rgb, to_tensors
from fretscope.models.backbone import Backbone
from fretscope.models.networks import (
    ImageModel,
    LinearHead,
    broadcast_classifier,
    broadcast_model,
)
from fretscope.models.registry import MissingModelError
from fretscope.shipping import ship_package
from fretscope.sources.tables import create_small_df

PREDICTION_COLUMNS = (*LABELS, "predicted_class", "confidence")

# Images with a mean RGB value below this threshold are classified as dark.
DARK_THRESHOLD = 64


def with_prediction(rows: DataFrame, classes: Sequence[str] = LABELS) -> DataFrame:
    """Replace `logits` with per-class scores, predicted_class and confidence, all null if the logits are invalid.

    Scores are rounded before comparison so that the predicted class is consistent with the displayed scores.
    """
    validated_df = rows.withColumn(
        "logits",
        F.when(scores.is_finite_vector("logits", len(classes)), F.col("logits")),
    )
    probabilities = scores.softmax("logits", len(classes))
    scored_df = validated_df.withColumns(
        {name: scores.rounded_score(p) for name, p in zip(classes, probabilities)}
    )
    score_cols = [F.col(name) for name in classes]
    prediction_cols = {
        "predicted_class": scores.top_class(score_cols, classes),
        "confidence": F.greatest(*score_cols),
    }
    return scored_df.withColumns(prediction_cols).drop("logits")


def with_display_texts(predictions_df: DataFrame) -> DataFrame:
    """Add the predicted class and confidence formatted for display, e.g. 'Electric' and '93.1%'."""
    return predictions_df.withColumns(
        {
            "display_class": F.initcap("predicted_class"),
            "display_confidence": scores.format_percent(F.col("confidence")),
        }
    )


def compute_head_logits(
    features_df: DataFrame, heads: Sequence[LinearHead]
) -> DataFrame:
    """Return one row per input row and head, with model_version and `logits` (null if `features` is invalid).

    All heads must have the same shape. They are stacked so that each vector is serialized to Python only once.
    """
    if not heads:
        raise MissingModelError("there is no classifier head to score with")
    spark = features_df.sparkSession
    ship_package(spark.sparkContext)
    n_classes, n_features = heads[0].weight.shape
    weight = np.stack([head.weight for head in heads])
    bias = np.stack([head.bias for head in heads])
    stacked_head_bc = broadcast_model(
        spark, LinearHead("stacked", weight.reshape(-1, n_features), bias.ravel())
    )

    @F.arrow_udf(schemas.DOUBLE_ARRAY)
    def compute_logits(features: pa.Array) -> pa.Array:
        layer = stacked_head_bc.value
        null_mask = features.is_null()
        inputs = np.zeros((len(features), n_features))
        inputs[~null_mask.to_numpy(zero_copy_only=False)] = (
            features.flatten().to_numpy().reshape(-1, n_features)
        )
        offsets = pa.array(np.arange(len(features) + 1) * len(layer.bias), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, layer.logits(inputs).ravel(), mask=null_mask
        )

    valid_features = F.when(
        scores.is_finite_vector("features", n_features), F.col("features")
    )
    versions = F.posexplode(F.lit([head.version for head in heads])).alias(
        "head", "model_version"
    )
    per_head_df = (
        features_df.withColumn("logits", compute_logits(valid_features))
        .drop("features")
        .select("*", versions)
    )
    return per_head_df.withColumn(
        "logits", F.slice("logits", F.col("head") * n_classes + 1, n_classes)
    ).drop("head")


def with_tensor_features(
    images: DataFrame, extract: Backbone, name: str = "features"
) -> DataFrame:
    """Apply `extract` to each image's 3 x 224 x 224 input tensor and add the result as a flat float array."""
    extractor_bc = broadcast_model(images.sparkSession, extract)

    def extract_features(image_batch: Sequence[np.ndarray]) -> dict:
        return {
            name: np.float32(extractor_bc.value(to_tensors(image_batch))).reshape(
                len(image_batch), -1
            )
        }

    return map_images(images, extract_features, **{name: schemas.FLOAT_ARRAY})


def with_tensor(images: DataFrame) -> DataFrame:
    """Add the full input `tensor` in channel, row, column order for use by external models (600 KB per row)."""
    return with_tensor_features(images, np.asarray, "tensor")


def with_tile_means(images: DataFrame) -> DataFrame:
    """Add `tile_means`, the input tensor average-pooled to a 4 x 4 grid per channel."""
    pooled_df = with_tensor_features(images, partial(pool, cells=4), "tile_means")
    return pooled_df.withColumn(
        "tile_means", F.col("tile_means").cast(schemas.DOUBLE_ARRAY)
    )


def classified(
    images: DataFrame, model: ImageModel, classes: Sequence[str] = LABELS
) -> DataFrame:
    """Add the model's prediction and the `lighting` category (dark or lit) for each image."""
    model_bc = broadcast_classifier(images.sparkSession, model, classes)

    def classify(image_batch: Sequence[np.ndarray]) -> dict:
        return {
            "logits": model_bc.value.logits(to_tensors(image_batch)).tolist(),
            "lighting": map(lighting, image_batch),
        }

    return with_prediction(
        map_images(
            images, classify, logits=schemas.DOUBLE_ARRAY, lighting=schemas.STRING
        ),
        classes,
    )


def lighting(pixels: np.ndarray) -> str:
    return "dark" if to_rgb(pixels).mean() < DARK_THRESHOLD else "lit"


def accuracy_by_lighting(labelled_images: DataFrame, model: ImageModel) -> DataFrame:
    """Compute model accuracy by `label` and lighting category, excluding images that fail to decode."""
    evaluated_df = classified(labelled_images, model).filter("lighting IS NOT NULL")
    evaluated_df = evaluated_df.selectExpr(
        "label", "lighting", "predicted_class = label AS is_correct"
    )
    all_groups = (
        {"label": label, "lighting": lighting}
        for label, lighting in product(LABELS, ("dark", "lit"))
    )
    return (
        evaluated_df.union(
            create_small_df(evaluated_df.sparkSession, all_groups, evaluated_df.schema)
        )
        .groupBy("label", "lighting")
        .agg(
            F.count("is_correct").alias("n_images"),
            F.count_if("is_correct").alias("n_correct"),
        )
        .selectExpr("*", "try_divide(n_correct, n_images) AS accuracy")
    )
