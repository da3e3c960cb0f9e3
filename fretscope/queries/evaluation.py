"""Queries that evaluate deployed models and training runs against the labels in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from fretscope.operators import evaluation, runs
from fretscope.plans.training import Experiment
from fretscope.scratch import new_scratch_path
from fretscope.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each deployed model version."""
    return evaluation.confusion_matrix(
        *_read_tables(spark, data_dir, "inference_events", "image_catalog")
    )


def accuracy_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class precision and recall for each deployed model version."""
    return evaluation.class_metrics(
        *_read_tables(spark, data_dir, "inference_events", "image_catalog")
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each deployed model version."""
    return evaluation.log_loss(
        *_read_tables(spark, data_dir, "inference_events", "image_catalog")
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confidence with observed accuracy per bin, to show whether confidence is a reliable drift signal."""
    return evaluation.calibration(
        *_read_tables(spark, data_dir, "inference_events", "image_catalog")
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's 20 most confidently misclassified images, which reveal gaps in its training data."""
    return evaluation.top_confident_errors(
        *_read_tables(spark, data_dir, "inference_events", "image_catalog")
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per training run, epoch and held-out split."""
    metrics = runs.epoch_metrics(
        *_read_tables(spark, data_dir, "run_outputs", "image_catalog")
    )
    return metrics.select(*runs.EPOCH_KEY, "n_usable", "n_unusable", "accuracy", "loss")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for each run and epoch, with electric as the positive class."""
    return runs.roc_auc(*_read_tables(spark, data_dir, "run_outputs", "image_catalog"))


def best_run_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run and epoch for each dataset version by validation accuracy, with its test accuracy."""
    return runs.best_per_dataset(
        *_read_tables(spark, data_dir, "training_runs", "run_outputs", "image_catalog")
    )


def log_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every training run with its settings, final validation metrics and dataset version."""
    tables = _read_tables(
        spark,
        data_dir,
        "training_runs",
        "run_outputs",
        "image_catalog",
        "split_manifests",
    )
    final_metrics = Experiment(
        spark, new_scratch_path(spark, "experiment")
    ).log_past_runs(*tables)
    return final_metrics.select(
        "run_id", "dataset_version", "manifest_rows", *runs.RUN_METRICS
    )
