"""Queries that preprocess images, run inference with saved models and convert the outputs into predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.domain import CURATED_FOLDERS
from fretscope.functions.scores import latency_ms
from fretscope.imaging.headers import HEADER_FIELDS, with_image_header
from fretscope.models.registry import load_heads
from fretscope.operators import files, scoring, submissions
from fretscope.operators.logs import Sender
from fretscope.operators.scoring import PREDICTION_COLUMNS
from fretscope.operators.shaping import repartition_if_small
from fretscope.plans import classification, detection
from fretscope.plans.training import Experiment
from fretscope.queries.inputs import (
    read_annotated_images,
    load_deployed_model,
    read_packed_files,
    load_pretrained_network,
)
from fretscope.scratch import new_scratch_path
from fretscope.sources.tables import read_table


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_image_header(
        repartition_if_small(read_table(spark, data_dir, "image_files"))
    ).filter("is_valid")


def intake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's upload validation status and selected input (upload or camera frame)."""
    selected_df = submissions.admitted(read_table(spark, data_dir, "submissions"))
    sizes_df = selected_df.selectExpr(
        "submission_id",
        "upload_state",
        "input_method",
        "bigint(length(content)) AS chosen_size",
    )
    return sizes_df.distinct()


def probe_camera_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid camera frame's timestamp-based filename and the hash and size of its PNG encoding."""
    return submissions.describe_camera_frames(
        read_table(spark, data_dir, "submissions")
    )


def preprocess_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each valid image and summarise its input tensor as 48 tile means."""
    return scoring.with_tile_means(_read_valid_images(spark, data_dir)).select(
        "path", "width", "height", "tile_means"
    )


def classify_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and classify submissions, log their events and return each outcome and prediction."""
    submissions_df = repartition_if_small(read_table(spark, data_dir, "submissions"))
    model = load_deployed_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    predictions_df = classification.classify_submissions(
        submissions_df, model, output_dir, Sender("PROD")
    )
    return predictions_df.select(
        "submission_id",
        "input_method",
        "outcome",
        "image_filename",
        *HEADER_FIELDS,
        *PREDICTION_COLUMNS,
    )


def classify_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid image in the directory tree with the deployed model."""
    model = load_deployed_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "scores")
    image_tree = read_packed_files(spark, data_dir).unpack(f"{output_dir}/data")
    return classification.classify_folder(image_tree, model, output_dir).select(
        "path", "image_hash", *PREDICTION_COLUMNS
    )


def classify_with_catch_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid submitted and annotated images with the three-class deep network; 'not_guitar' is the catch-all."""
    model = load_pretrained_network(spark, data_dir)
    submissions_df = repartition_if_small(read_table(spark, data_dir, "submissions"))
    annotated_df = read_annotated_images(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    return classification.classify_with_catch_class(
        submissions_df, annotated_df, model, output_dir, Sender("PROD")
    )


def extract_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a feature vector from each valid image with the frozen deep network, for training classifier heads."""
    network = load_pretrained_network(spark, data_dir)
    images_df = repartition_if_small(read_table(spark, data_dir, "image_files"))
    return classification.extract_features(
        images_df, network, new_scratch_path(spark, "features")
    ).drop("model_version")


def detect_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an instrument detector and return each valid image's detection outcome, bounding box and predicted class."""
    model = load_deployed_model(spark, data_dir)
    annotated_df = read_annotated_images(spark, data_dir)
    output_dir = new_scratch_path(spark, "detection")
    files_df = read_packed_files(spark, data_dir).read_all()
    detector = detection.train_detector(annotated_df, Experiment(spark, output_dir))
    images_df = files_df.select("path", "content").union(
        annotated_df.selectExpr("'annotated:' || picture_id", "content")
    )
    box_columns = [
        f"box.{name} AS box_{name}" for name in ("x", "y", "width", "height")
    ]
    scored_df = detection.classify_detected(images_df, detector, model, output_dir)
    return scored_df.selectExpr(
        "path",
        "width",
        "height",
        "instrument_score",
        "outcome",
        *box_columns,
        *PREDICTION_COLUMNS,
    )


def accuracy_by_lighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's accuracy on dark and well-lit curated images, excluding CMYK and WEBP files."""
    curated_df = with_image_header(
        files.with_layout_columns(
            read_packed_files(spark, data_dir).read_files(*CURATED_FOLDERS)
        )
    )
    eligible_df = curated_df.filter(
        "image_format = 'PNG' OR image_format = 'JPEG' AND num_channels < 4"
    )
    return scoring.accuracy_by_lighting(
        eligible_df, load_deployed_model(spark, data_dir)
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored feature vector with each saved classifier head."""
    heads = load_heads(read_table(spark, data_dir, "model_weights"))
    logits_df = scoring.compute_head_logits(
        read_table(spark, data_dir, "image_features"), heads
    )
    return scoring.with_prediction(logits_df).select(
        "image_id", "model_version", *PREDICTION_COLUMNS
    )


def decide_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive class probabilities, predicted class, display strings and latency from each raw network output."""
    outputs_df = (
        read_table(spark, data_dir, "run_outputs")
        .select("output_id", "logits", "elapsed_s")
        .distinct()
    )
    predictions_df = scoring.with_display_texts(scoring.with_prediction(outputs_df))
    latency_col = latency_ms(F.col("elapsed_s")).alias("latency_ms")
    return predictions_df.select(
        "output_id",
        *PREDICTION_COLUMNS,
        "display_class",
        "display_confidence",
        latency_col,
    )
