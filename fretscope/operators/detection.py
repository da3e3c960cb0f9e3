"""Two-stage scoring: detect and localise an instrument in an image, then classify the cropped region."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import FALLBACK_CLASS, LABELS
from fretscope.functions.identity import content_hash
from fretscope.imaging.headers import with_image_header
from fretscope.imaging.pictures import map_images
from fretscope.imaging.tensors import INPUT_SIZE, to_rgb, to_tensors
from fretscope.models import windows
from fretscope.models.detector import Detector, WindowDetector
from fretscope.models.networks import (
    ImageModel,
    LinearHead,
    broadcast_classifier,
    broadcast_model,
)
from fretscope.operators import scoring, training
from fretscope.operators.wide_fitting import fit_packed_head
from fretscope.scratch import checkpoint, temporary_checkpoints
from fretscope.session import WIDE_ROW_SETTINGS, preferring

# Output classes and input_kind of a detector head.
PRESENCE_CLASSES = (FALLBACK_CLASS, "instrument")
WINDOW_INPUT_KIND = "windows"

# Minimum intersection over union (IoU) with the ground-truth box for an instrument to count as located.
MIN_IOU = 0.5


@dataclass(frozen=True)
class DetectorSettings:
    """Hyperparameters for detector training.

    A window whose IoU with the ground-truth box is below `wrong_overlap` is a negative example. Each image contributes
    `random_negatives` of these, plus `hard_negatives` that the current model scores highly in each of `mining_rounds`.
    `miss_cost` is the cost of a false negative relative to a false positive.
    """

    wrong_overlap: float = 0.4
    random_negatives: int = 6
    hard_negatives: int = 3
    mining_rounds: int = 1
    weight_decay: float = 0.003
    miss_cost: float = 3.0


def filter_valid_annotations(annotated: DataFrame) -> DataFrame:
    """Keep valid images with either no instrument or an in-bounds bounding box, which is returned as `true_box`."""
    in_bounds_expr = """least(box.x, box.y) >= 0 AND least(box.width, box.height) > 0
        AND bigint(box.x) + box.width <= width AND bigint(box.y) + box.height <= height"""
    has_valid_box = F.col("label").isin(*LABELS) & F.expr(in_bounds_expr)
    valid = with_image_header(annotated).filter(
        F.col("is_valid") & (has_valid_box | (F.col("label") == FALLBACK_CLASS))
    )
    return valid.withColumn("true_box", F.when(has_valid_box, F.col("box"))).drop("box")


def build_training_set(annotated: DataFrame) -> training.TrainingSet:
    """Build a training set of thumbnails from the valid images in the train split, decoding each image once."""
    presence_label = F.when(F.col("true_box").isNull(), PRESENCE_CLASSES[0]).otherwise(
        PRESENCE_CLASSES[1]
    )
    example_key = F.concat_ws(
        " ", content_hash("content"), F.col("true_box").cast("string")
    )
    valid = filter_valid_annotations(annotated.filter("split = 'train'")).withColumns(
        {"label": presence_label, "key": example_key}
    )

    def make_thumbnails(decoded_images: Sequence[np.ndarray]) -> dict:
        return {
            "thumbnail": [
                windows.thumbnail(to_rgb(pixels)) for pixels in decoded_images
            ]
        }

    thumbnails = map_images(valid, make_thumbnails, thumbnail=schemas.BINARY).filter(
        "thumbnail IS NOT NULL"
    )
    normalized_box = F.expr(
        """if(true_box IS NULL, NULL, array(
        true_box.x / width, true_box.y / height,
        (true_box.x + true_box.width) / width, (true_box.y + true_box.height) / height))"""
    )
    with preferring(annotated.sparkSession, WIDE_ROW_SETTINGS):
        thumbnails = checkpoint(
            thumbnails.select(
                "key", "split", "label", "thumbnail", normalized_box.alias("shares")
            )
        )
    return training.summarize_training_set(
        thumbnails, PRESENCE_CLASSES, "key", "thumbnail"
    )


def fit_detector(
    training_set: training.TrainingSet, version: str, settings: DetectorSettings
) -> LinearHead:
    """Fit a `WindowDetector` head by logistic regression on windows, mining hard negatives from every image.

    The head is then calibrated with Platt scaling (Platt, 1999), so that an image's top window score gives the odds
    that the image contains an instrument.
    """
    spark = training_set.rows.sparkSession
    solver_kwargs = {
        "version": version,
        "weight_decay": settings.weight_decay,
        "tolerance": 1e-4,
    }
    with temporary_checkpoints(spark), preferring(spark, WIDE_ROW_SETTINGS):
        examples = checkpoint(
            _sample_training_windows(training_set.rows, None, settings)
        )
        head = fit_packed_head(examples, PRESENCE_CLASSES, **solver_kwargs)
        for _ in range(settings.mining_rounds):
            examples = examples.union(
                checkpoint(
                    _sample_training_windows(
                        training_set.rows, WindowDetector(head), settings
                    )
                )
            )
            head = fit_packed_head(examples, PRESENCE_CLASSES, **solver_kwargs)
        max_scores = checkpoint(
            _max_window_scores(training_set.rows, WindowDetector(head))
        ).withColumn("split", F.lit("train"))
        weight = F.col("weight") * F.when(
            F.col("label") == PRESENCE_CLASSES[1], settings.miss_cost
        ).otherwise(1.0)
        weighted = training.with_balanced_weights(max_scores, "label").withColumn(
            "weight", weight
        )
        calibrator = training.fit_head(
            training_set._replace(rows=weighted), standardize=False, **solver_kwargs
        )
    slope = max(np.diff(calibrator.weight[:, 0]).item(), 1e-3)
    return replace(
        head,
        weight=slope * head.weight,
        bias=slope * head.bias + calibrator.bias,
        input_kind=WINDOW_INPUT_KIND,
    )


def _sample_training_windows(
    images: DataFrame, detector: WindowDetector | None, settings: DetectorSettings
) -> DataFrame:
    """Sample (label, features) rows: positives and random negatives, or hard negatives if `detector` is given."""

    def sample_image(
        key: str, thumbnail: bytes, shares: list[float] | None
    ) -> pa.RecordBatch:
        channels = windows.compute_feature_channels(thumbnail)
        boxes = windows.all_windows()
        ious = (
            windows.compute_iou(boxes, np.array(shares))
            if shares
            else np.zeros(len(boxes))
        )
        positives, negatives = [], np.flatnonzero(ious < settings.wrong_overlap)
        if detector:
            # The top-scoring windows are near-duplicates, so sample at exponentially spaced ranks.
            ranks = 3 ** np.arange(settings.hard_negatives) - 1
            negatives = negatives[
                np.argpartition(-detector.scores(channels)[negatives], ranks)[ranks]
            ]
        else:
            positives = [shares, boxes[ious.argmax()]] if shares else []
            negatives = np.random.default_rng(int(key[:8], 16)).choice(
                negatives, settings.random_negatives
            )
        features = [
            row.tobytes()
            for row in windows.window_features(
                channels, np.vstack([*positives, boxes[negatives]])
            )
        ]
        return pa.record_batch(
            [
                [PRESENCE_CLASSES[1]] * len(positives)
                + [PRESENCE_CLASSES[0]] * len(negatives),
                features,
            ],
            columns,
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (sample_image(**row) for batch in batches for row in batch.to_pylist())

    columns = ["label", "features"]
    return images.select("key", "thumbnail", "shares").mapInArrow(
        sample_partition, "label string, features binary"
    )


def _max_window_scores(images: DataFrame, detector: WindowDetector) -> DataFrame:
    @F.arrow_udf(schemas.DOUBLE)
    def max_score(thumbnails: pa.Array) -> pa.Array:
        return pa.array(
            [
                float(
                    detector.scores(
                        windows.compute_feature_channels(thumb.as_py())
                    ).max()
                )
                for thumb in thumbnails
            ],
            "double",
        )

    return images.select("label", F.array(max_score("thumbnail")).alias("features"))


def detected(
    images: DataFrame, detect: Detector | None, model: ImageModel | None = None
) -> DataFrame:
    """Add `instrument_score`, `outcome`, `box` (x, y, width, height) and the model's prediction for the cropped box.

    An image is 'classified' if its score is above 0.5. Otherwise it is 'rejected', with no box or prediction, rather
    than being forced into a class. It is 'unscored' if there is no detector or the image cannot be decoded.
    """
    spark = images.sparkSession
    classifier = model and broadcast_classifier(spark, model, LABELS)
    detector = broadcast_model(spark, detect)

    def classify_crops(decoded_images: Sequence[np.ndarray]) -> dict:
        if detector.value is None:
            return {}
        scores, normalized_boxes, crops = [], [], []
        for pixels in decoded_images:
            box = detector.value(to_rgb(pixels))
            scores.append(box.score if box else 0.0)
            normalized_boxes.append(
                np.divide(box[:4], pixels.shape[1::-1] * 2).tolist()
                if scores[-1] > 0.5
                else None
            )
            crops += (
                [pixels[box.top : box.bottom, box.left : box.right]]
                if normalized_boxes[-1]
                else []
            )
        logits = iter(
            classifier.value.logits(to_tensors(crops)).tolist()
            if classifier and crops
            else []
        )
        return {
            "instrument_score": scores,
            "box": normalized_boxes,
            "logits": [coords and next(logits, None) for coords in normalized_boxes],
        }

    output_types = {
        "instrument_score": schemas.DOUBLE,
        "box": schemas.DOUBLE_ARRAY,
        "logits": schemas.DOUBLE_ARRAY,
    }
    detections = map_images(
        images.drop(*output_types), classify_crops, side=2 * INPUT_SIZE, **output_types
    )
    dimensions = enumerate(("width", "height") * 2)
    left, top, right, bottom = (
        F.round(F.col("box")[i] * F.col(dim)).cast("int") for i, dim in dimensions
    )
    box = F.struct(
        left.alias("x"),
        top.alias("y"),
        (right - left).alias("width"),
        (bottom - top).alias("height"),
    )
    outcome = F.expr(
        "if(instrument_score IS NULL, 'unscored', if(box IS NULL, 'rejected', 'classified'))"
    )
    return scoring.with_prediction(
        detections.withColumns(
            {"outcome": outcome, "box": F.when(F.col("box").isNotNull(), box)}
        )
    )


def box_iou(box: str, other: str) -> Column:
    """Return the intersection over union of two box columns (x, y, width, height), or 0 if either is null."""

    def overlap_length(start: str, size: str) -> str:
        end = f"least({box}.{start} + {box}.{size}, {other}.{start} + {other}.{size})"
        return f"greatest(0L, {end} - greatest({box}.{start}, {other}.{start}))"

    intersection = f"{overlap_length('x', 'width')} * {overlap_length('y', 'height')}"
    area_sum = " + ".join(
        f"bigint({column}.width) * {column}.height" for column in (box, other)
    )
    return F.expr(f"coalesce({intersection} / ({area_sum} - {intersection}), 0)")


def detection_metrics_by_setting(detections: DataFrame) -> DataFrame:
    """Compute localisation and rejection rates per `setting`, given `detected` output with a `true_box` column."""
    iou = F.when(F.col("true_box").isNotNull(), box_iou("box", "true_box"))
    return (
        detections.filter("outcome != 'unscored'")
        .groupBy(F.coalesce("setting", F.lit("unknown")).alias("setting"))
        .agg(
            F.count(iou).alias("n_instruments"),
            F.avg(iou).alias("mean_overlap"),
            F.avg((iou >= MIN_IOU).cast("int")).alias("located"),
            F.expr(
                "avg(int(outcome = 'rejected')) FILTER (WHERE true_box IS NOT NULL) AS instruments_rejected"
            ),
            F.expr("count_if(true_box IS NULL) AS n_others"),
            F.expr(
                "avg(int(outcome = 'rejected')) FILTER (WHERE true_box IS NULL) AS others_rejected"
            ),
        )
    )
