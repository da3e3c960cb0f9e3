"""Two-stage pipeline: train a detector on annotated images, then reject or crop each image before classifying it."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.imaging.headers import with_image_header
from fretscope.models.detector import Detector, WindowDetector
from fretscope.models.networks import ImageModel
from fretscope.models.registry import MissingModelError, load_heads
from fretscope.operators import detection
from fretscope.operators.detection import DetectorSettings
from fretscope.operators.files import apply_per_distinct_content
from fretscope.operators.scoring import PREDICTION_COLUMNS
from fretscope.plans.classification import quarantine_invalid_images
from fretscope.plans.training import Experiment, new_run_id, build_run_record
from fretscope.scratch import checkpoint
from fretscope.session import run_concurrently
from fretscope.sources.store import Table


def train_detector(
    annotated_df: DataFrame,
    experiment: Experiment,
    settings: DetectorSettings = DetectorSettings(),
    run_id: str | None = None,
) -> WindowDetector | None:
    """Fit a detector on the train split of `schemas.ANNOTATED_IMAGES`, save it, and return the reloaded model.

    Logs the run with box overlap and rejection metrics on the test split, grouped by the `setting` column. Returns None
    unless the training set contains images both with and without an instrument.
    """
    run_id, started_at = run_id or new_run_id("detector"), datetime.now(UTC)
    training_set, detector = detection.build_training_set(annotated_df), None
    if training_set.has_every_class:
        experiment.save_model(
            run_id, lambda: detection.fit_detector(training_set, run_id, settings)
        )
        detector = load_detector(experiment, run_id)

    def build_run_records() -> list[dict]:
        detections_df = detection.detected(
            detection.filter_valid_annotations(annotated_df.filter("split = 'test'")),
            detector,
        )
        test_metrics_df = detection.detection_metrics_by_setting(detections_df)
        metrics = {"train_n": float(training_set.n_train)}
        for setting, name, value in (
            test_metrics_df.unpivot("setting", None, "name", "value").dropna().collect()
        ):
            metrics[f"test_{setting}_{name}"] = value
        return [
            build_run_record(
                run_id, started_at, training_set.fingerprint, asdict(settings), metrics
            )
        ]

    experiment.log(run_id, build_run_records)
    return detector


def load_detector(experiment: Experiment, version: str) -> WindowDetector:
    return WindowDetector(
        *load_heads(experiment.models.read(), [version], detection.WINDOW_INPUT_KIND)
    )


def classify_detected(
    images_df: DataFrame, detector: Detector | None, model: ImageModel, output: str
) -> DataFrame:
    """Overwrite {output}/scores with the outcome, bounding box and prediction for each valid image (path, content).

    Images without an instrument are also written to {output}/rejected. Invalid and undecodable images are quarantined.
    """
    if model is None:
        raise MissingModelError("there is no classifier for the crops")
    spark = images_df.sparkSession
    detections_df = apply_per_distinct_content(
        images_df.select("path", "content"),
        lambda distinct_df: detection.detected(
            with_image_header(distinct_df), detector, model
        ),
    )
    results_df = checkpoint(
        detections_df.withColumn("model_version", F.lit(model.version))
    )
    detection_columns = "path", "image_hash", "width", "height", "instrument_score"
    scores_df = results_df.filter("is_valid").select(
        *detection_columns, "outcome", "box", "model_version", *PREDICTION_COLUMNS
    )
    stored_scores_df, *_ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/scores").replace(scores_df),
        lambda: Table(spark, f"{output}/rejected").replace(
            results_df.filter("outcome = 'rejected'").select(*detection_columns)
        ),
        lambda: quarantine_invalid_images(
            results_df, ["path", "image_hash"], Table(spark, f"{output}/quarantine")
        ),
    )
    return stored_scores_df
