"""Classification jobs for submissions and folders. The model is passed in, so a missing one fails before any write."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.domain import FALLBACK_CLASS, CLASSES, LABELS
from fretscope.imaging.headers import with_image_header
from fretscope.models.networks import ImageModel, OnnxNetwork
from fretscope.operators import files, scoring, submissions
from fretscope.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small, not_in
from fretscope.operators.logs import Sender
from fretscope.plans.logs import ship_events
from fretscope.scratch import checkpoint
from fretscope.session import run_concurrently
from fretscope.sources.folders import FolderTree
from fretscope.sources.logs import Sink
from fretscope.sources.store import Table

logger = logging.getLogger(__name__)

# A file is already scored if its path, size, modification time and model version all match an existing score.
_FILE_KEY = [*files.FILE_VERSION_COLUMNS, "model_version"]


def classify_submissions(
    submissions_df: DataFrame,
    model: ImageModel,
    output: str,
    sender: Sender,
    sink: Sink | None = None,
    classes: Sequence[str] = LABELS,
) -> DataFrame:
    """Store one prediction per submission, quarantine invalid inputs, and log an event for each instrument.

    Predictions are committed first, so a logging failure cannot lose them. A rerun scores only the submissions this
    model version has not scored, and ships only undelivered events. Returns the stored predictions.
    """
    spark = submissions_df.sparkSession
    predictions_table = Table(spark, f"{output}/predictions")

    def read_predictions() -> DataFrame:
        return predictions_table.read().filter(F.col("model_version") == model.version)

    def store_predictions(df: DataFrame) -> DataFrame:
        return predictions_table.append(
            submissions.predictions(df, model, classes).dropDuplicates(
                ["submission_id"]
            )
        )

    if predictions_table.exists():
        ids_df = submissions_df.select("submission_id").distinct()
        new_ids_df = broadcast_if_small(
            not_in(ids_df, read_predictions(), ["submission_id"]), MAX_BROADCAST_KEYS
        )
        store_predictions(submissions_df.join(new_ids_df, "submission_id", "left_semi"))
        predictions_df = read_predictions().join(ids_df, "submission_id", "left_semi")
    else:
        predictions_df = store_predictions(submissions_df)

    quarantine_table = Table(spark, f"{output}/quarantine")
    run_concurrently(
        spark,
        lambda: quarantine_table.append_new(
            submissions.get_rejected_inputs(predictions_df),
            ["submission_id", "input_method"],
        ),
        lambda: _ship_new_events(
            submissions.build_valid_events(predictions_df), sender, output, sink
        ),
    )
    return predictions_df


def _ship_new_events(
    events_df: DataFrame, sender: Sender, output: str, sink: Sink | None
) -> None:
    delivered_table = Table(events_df.sparkSession, f"{output}/delivered")
    try:
        pending_df = (
            not_in(events_df, delivered_table.read(), ["event_id"])
            if delivered_table.exists()
            else events_df
        )
        failed_df = ship_events(pending_df, sender, output, sink)
        delivered_table.append(
            pending_df.select("event_id").join(failed_df, "event_id", "left_anti")
        )
    except Exception:
        logger.exception(
            "the predictions in %s are stored, but their events could not be logged",
            output,
        )


def classify_with_catch_class(
    submissions_df: DataFrame,
    annotated_df: DataFrame,
    model: ImageModel,
    output: str,
    sender: Sender,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Score submissions and annotated images with a model that has a fallback class ('neither').

    Submissions go through `classify_submissions`. Invalid annotated images are written to {output}/annotated_quarantine,
    and items predicted as the fallback class to {output}/caught. Returns the predictions for all valid images.
    """
    spark = submissions_df.sparkSession
    prediction_columns = [*classes, "predicted_class", "confidence"]
    accepted_df = classify_submissions(
        submissions_df, model, output, sender, classes=classes
    ).filter("outcome = 'accepted'")
    scored_images_df = checkpoint(
        scoring.classified(
            with_image_header(annotated_df.select("picture_id", "content")),
            model,
            classes,
        )
    )
    quarantine_invalid_images(
        scored_images_df, ["picture_id"], Table(spark, f"{output}/annotated_quarantine")
    )
    predictions_df = accepted_df.selectExpr(
        "'submission' AS origin", "submission_id AS item_id", *prediction_columns
    ).union(
        scored_images_df.filter("is_valid").selectExpr(
            "'annotated'", "picture_id", *prediction_columns
        )
    )
    fallback_df = predictions_df.filter(
        F.col("predicted_class") == FALLBACK_CLASS
    ).withColumn("model_version", F.lit(model.version))
    Table(spark, f"{output}/caught").append_new(
        fallback_df, ["origin", "item_id", "model_version"]
    )
    return predictions_df


def extract_features(
    image_files_df: DataFrame, network: OnnxNetwork, output: str
) -> DataFrame:
    """Overwrite {output}/features with the frozen network's feature vectors for valid images, and quarantine the rest."""
    spark = image_files_df.sparkSession
    labeled_df = files.with_layout_columns(image_files_df).select(
        "path", "split", "label", "content"
    )
    results_df = files.apply_per_distinct_content(
        labeled_df,
        lambda distinct_df: scoring.with_tensor_features(
            with_image_header(distinct_df), network
        ),
    )
    quarantine_invalid_images(
        results_df, ["path", "image_hash"], Table(spark, f"{output}/quarantine")
    )
    features_df = results_df.filter("is_valid").select(
        "path", "image_hash", "split", "label", "features"
    )
    return Table(spark, f"{output}/features").replace(
        features_df.withColumn("model_version", F.lit(network.version))
    )


def quarantine_invalid_images(
    results_df: DataFrame, key_columns: list[str], quarantine_table: Table
) -> None:
    """Quarantine invalid or undecodable images with their failure reason, and log the number of new rows per reason."""
    failures_df = results_df.selectExpr(
        *key_columns, "coalesce(defect, decode_error) AS reason"
    ).filter("reason IS NOT NULL")
    counts_df = (
        quarantine_table.append_new(failures_df, key_columns).groupBy("reason").count()
    )
    logger.info("newly in %s: %s", quarantine_table.path, dict(counts_df.collect()))


def classify_folder(
    tree: FolderTree, model: ImageModel, output: str, folder: str = ""
) -> DataFrame:
    """Recursively score the valid images under a folder. A rerun reads only the files that have no score yet.

    Invalid and undecodable files are quarantined with the reason. Returns the scores of the files currently present.
    """
    scores_table = Table(tree.spark, f"{output}/scores")
    quarantine_table = Table(tree.spark, f"{output}/quarantine")
    listing_df = tree.list_files(folder, recursive=True).withColumn(
        "model_version", F.lit(model.version)
    )
    is_first_run = not scores_table.exists()
    if not is_first_run:
        listing_df = checkpoint(listing_df)
    pending_df = (
        listing_df
        if is_first_run
        else not_in(listing_df, scores_table.read(), _FILE_KEY)
    )
    results_df = checkpoint(
        scoring.classified(
            files.with_image_metadata(tree.with_content(pending_df)), model
        )
    )

    quarantine_invalid_images(results_df, ["path", "image_hash"], quarantine_table)
    new_scores_df = scores_table.append(
        results_df.filter("is_valid").select(
            *_FILE_KEY, "image_hash", *scoring.PREDICTION_COLUMNS
        )
    )
    return (
        new_scores_df
        if is_first_run
        else scores_table.read().join(listing_df, _FILE_KEY, "left_semi")
    )
