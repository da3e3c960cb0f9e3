"""Processing of user submissions, from input validation to prediction events.

Deduplication runs after the image bytes are dropped: scoring a few duplicates is cheaper than shuffling every image.
"""

import time
from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import FALLBACK_CLASS, IMAGE_EXTENSIONS, LABELS, MAX_UPLOAD_BYTES
from fretscope.functions import paths
from fretscope.functions.identity import content_hash, deterministic_uuid
from fretscope.functions.rules import event_violations
from fretscope.functions.scores import latency_ms
from fretscope.functions.times import timestamp_filename
from fretscope.imaging.headers import HEADER_FIELDS, with_image_header
from fretscope.imaging.jvm import encode_png
from fretscope.imaging.pictures import map_images
from fretscope.imaging.tensors import to_tensors
from fretscope.models.networks import ImageModel, broadcast_classifier
from fretscope.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from fretscope.operators.scoring import with_prediction
from fretscope.operators.shaping import repartition_if_small, expand_struct


def admitted(submissions: DataFrame) -> DataFrame:
    """Replace the raw inputs with upload_state, input_method and `content`. Camera frames take precedence."""
    upload_state = (
        F.when(F.col("upload_bytes").isNull(), "none")
        .when(~paths.has_extension("upload_name", IMAGE_EXTENSIONS), "bad_type")
        .when(F.length("upload_bytes") > MAX_UPLOAD_BYTES, "too_large")
        .otherwise("admitted")
    )
    selected_df = submissions.withColumn("upload_state", upload_state).selectExpr(
        "*",
        "if(camera_bytes IS NOT NULL, 'camera', if(upload_state = 'admitted', 'upload', NULL)) AS input_method",
        "coalesce(camera_bytes, if(upload_state = 'admitted', upload_bytes, NULL)) AS content",
    )
    return selected_df.drop("upload_name", "upload_bytes", "camera_bytes")


def describe_camera_frames(submissions: DataFrame) -> DataFrame:
    """Return the metadata and PNG encoding of each valid camera frame.

    Frames have no source file, so they are named by timestamp and hashed as PNG. Deduplication shuffles only the
    frames of duplicate submissions.
    """
    frames_df = submissions.selectExpr(
        "submission_id", "submitted_at", "camera_bytes AS content"
    ).dropna()
    duplicate_ids_df = (
        submissions.groupBy("submission_id").count().filter("count > 1").drop("count")
    )
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df, MAX_BROADCAST_KEYS)
    deduplicated_df = frames_df.join(
        duplicate_ids_df, "submission_id", "left_semi"
    ).dropDuplicates(["submission_id"])
    valid_df = with_image_header(
        repartition_if_small(frames_df)
        .join(duplicate_ids_df, "submission_id", "left_anti")
        .union(deduplicated_df)
    ).filter("is_valid")
    png_col = encode_png(F.col("content"), F.col("image_format"), F.col("num_channels"))
    encoded_df = expand_struct(valid_df, F.struct(png_col.alias("png")))
    return encoded_df.select(
        "submission_id",
        timestamp_filename("submitted_at").alias("filename"),
        *HEADER_FIELDS,
        "png",
        content_hash("png").alias("image_hash"),
        F.length("png").cast("long").alias("file_size_bytes"),
    )


def predictions(
    submissions: DataFrame, model: ImageModel, classes: Sequence[str] = LABELS
) -> DataFrame:
    """Validate and classify each submission, in batch or streaming mode. Duplicates are not removed.

    `classes` names the model's outputs. Latency is the batch inference time divided by the batch size.
    """
    model_bc = broadcast_classifier(submissions.sparkSession, model, classes)

    def classify(image_batch: Sequence[np.ndarray]) -> dict:
        network = model_bc.value
        start_time = time.perf_counter()
        logits = network.logits(to_tensors(image_batch)).tolist()
        return {
            "logits": logits,
            "elapsed_s": repeat((time.perf_counter() - start_time) / len(image_batch)),
        }

    upload_content = F.expr("if(is_valid AND input_method = 'upload', content, NULL)")
    images_df = expand_struct(
        with_image_header(admitted(submissions)),
        F.struct(
            content_hash(upload_content).alias("upload_hash"),
            F.length(upload_content).alias("upload_size"),
        ),
    )
    output_types = {"logits": schemas.DOUBLE_ARRAY, "elapsed_s": schemas.DOUBLE}
    scored_df = map_images(
        images_df,
        classify,
        hash_as_png=F.expr("is_valid AND input_method = 'camera'"),
        **output_types,
    )
    scored_df = scored_df.selectExpr(
        "*",
        "coalesce(upload_hash, png_hash) AS image_hash",
        "coalesce(upload_size, png_bytes) AS file_size_bytes",
    )
    has_hash = F.col("image_hash").isNotNull()
    scored_df = scored_df.withColumns(
        {name: F.when(has_hash, F.col(name)) for name in output_types}
        | {"lacks_png": F.when(~has_hash, "no_png_form")}
    )
    return with_prediction(scored_df, classes).select(
        "submission_id",
        "session_id",
        "submitted_at",
        F.lit(model.version).alias("model_version"),
        "upload_state",
        "input_method",
        F.expr(
            "if(input_method IS NULL, 'no_input', if(is_valid, 'accepted', 'invalid')) AS outcome"
        ),
        F.expr(
            "if(input_method IS NULL, NULL, coalesce(defect, decode_error, lacks_png)) AS unscored_because"
        ),
        F.when(F.col("is_valid"), timestamp_filename("submitted_at")).alias(
            "image_filename"
        ),
        *[F.expr(f"if(is_valid, {name}, NULL) AS {name}") for name in HEADER_FIELDS],
        "image_hash",
        "file_size_bytes",
        *LABELS,
        (
            F.col(FALLBACK_CLASS)
            if FALLBACK_CLASS in classes
            else 0 * F.col("confidence")
        ).alias(FALLBACK_CLASS),
        "predicted_class",
        "confidence",
        latency_ms(F.col("elapsed_s")).alias("latency_ms"),
    )


def get_rejected_inputs(predictions_df: DataFrame) -> DataFrame:
    """Return one row per rejected input with its reason: bad upload, invalid or undecodable image, or invalid event."""
    reasons_expr = """inline(array(
        struct('upload' AS input_method, if(upload_state IN ('bad_type', 'too_large'), upload_state, NULL) AS reason),
        struct(input_method, unscored_because AS reason)))"""
    unscored_df = predictions_df.selectExpr("submission_id", reasons_expr).filter(
        "reason IS NOT NULL"
    )
    invalid_events_df = _build_and_validate_events(predictions_df).filter(
        "size(violations) > 0"
    )
    return unscored_df.union(
        invalid_events_df.selectExpr(
            "submission_id",
            "input_method",
            "'invalid_event: ' || array_join(violations, ', ')",
        )
    )


def build_valid_events(predictions_df: DataFrame) -> DataFrame:
    """Return one validated event, with its input_method, per submission classified as an instrument."""
    return (
        _build_and_validate_events(predictions_df)
        .filter("size(violations) = 0")
        .select(*schemas.EVENT.names, "input_method")
    )


def _build_and_validate_events(predictions_df: DataFrame) -> DataFrame:
    """Build prediction events and add their validation `violations`.

    The event ID is derived from the submission and model, so a prediction keeps its ID across retries and restarts.
    """
    events_df = predictions_df.filter(
        F.col("predicted_class").isin(*LABELS)
    ).withColumn(
        "event_id", deterministic_uuid("submission_id", "session_id", "model_version")
    )
    events_df = events_df.selectExpr(
        "event_id",
        "submitted_at AS image_capture_timestamp",
        "session_id",
        "model_version",
        "image_filename",
        "image_hash",
        "width AS image_width_px",
        "height AS image_height_px",
        "image_format",
        "file_size_bytes AS image_file_size_bytes",
        "num_channels",
        "predicted_class",
        "confidence AS confidence_score",
        "struct(acoustic, electric, coalesce(not_guitar, 0D) AS not_guitar) AS all_class_probabilities",
        "latency_ms AS inference_latency_ms",
        "input_method",
        "submission_id",
    )
    return expand_struct(events_df, F.struct(event_violations().alias("violations")))
