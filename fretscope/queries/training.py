"""Queries that train a model, save and log it in a new experiment directory, and return its scores or metrics."""

from pyspark.sql import DataFrame, SparkSession

from fretscope.domain import CLASSES
from fretscope.operators.tuning import TunableNetwork
from fretscope.plans import training
from fretscope.queries.inputs import (
    read_annotated_images,
    load_deployed_model,
    read_packed_files,
    load_pretrained_network,
)
from fretscope.scratch import new_scratch_path
from fretscope.sources.tables import read_table

WEIGHT_DECAY_GRID = (0.001, 0.01, 0.1, 1.0)
LAST_CONV_LAYER = "block8.conv2"

_SPLIT_SIZE_COLUMNS = (
    "bigint(metrics.train_n) AS n_train",
    "bigint(metrics.val_n) AS n_val",
)
_IS_BEST_COLUMN = "boolean(settings.is_best) AS is_best"


def _create_experiment(spark: SparkSession) -> training.Experiment:
    return training.Experiment(spark, new_scratch_path(spark, "experiment"))


def _read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.filter_valid_vectors(read_table(spark, data_dir, "image_features"))


def _metric_columns(*names: str) -> list[str]:
    return [f"metrics.{name} AS {name}" for name in names]


def train_classifier_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary classifier head on the frozen image features and score all images with it."""
    scored_df = training.train_head(
        _read_feature_vectors(spark, data_dir), _create_experiment(spark)
    )
    return scored_df.select("image_id", "split", "label", "electric", "predicted_class")


def train_catch_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier head with a third, catch-all class for images that show neither guitar type."""
    scored_df = training.train_head(
        _read_feature_vectors(spark, data_dir), _create_experiment(spark), CLASSES
    )
    return scored_df.select("image_id", "split", "label", *CLASSES, "predicted_class")


def head_hyperparameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search four weight decay values for the classifier head and select the best on the validation split."""
    runs_df = training.sweep_weight_decay(
        _read_feature_vectors(spark, data_dir),
        _create_experiment(spark),
        WEIGHT_DECAY_GRID,
    )
    weight_decay_expr = "double(settings.weight_decay) AS weight_decay"
    return runs_df.selectExpr(
        weight_decay_expr,
        *_SPLIT_SIZE_COLUMNS,
        *_metric_columns("train_loss", "val_loss"),
        _IS_BEST_COLUMN,
    )


def train_from_split_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on pixel data from the train folders and score the images in all three splits."""
    scored_df = training.train_on_split_folders(
        read_packed_files(spark, data_dir), _create_experiment(spark)
    )
    return scored_df.select("path", "split", "label", "electric", "predicted_class")


def retrain_from_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain end to end: curate, split and version the raw images, then train, evaluate and log the run."""
    scored_df = training.retrain(
        read_packed_files(spark, data_dir),
        _create_experiment(spark),
        training.new_run_id("retrained"),
    )
    return scored_df.select(
        "path", "label", "image_hash", "split", "electric", "predicted_class"
    )


def retrain_with_concert_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with low-light concert images added and return each test image's lighting and before/after scores."""
    deployed_model = load_deployed_model(spark, data_dir)
    annotated_df = read_annotated_images(spark, data_dir)
    return training.retrain_with_concerts(
        read_packed_files(spark, data_dir),
        annotated_df,
        deployed_model,
        _create_experiment(spark),
    )


def fine_tune_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the pretrained deep network on the train folders and return per-epoch scores for all splits."""
    tensors_df = read_table(spark, data_dir, "network_tensors")
    pretrained_network = TunableNetwork.of(
        load_pretrained_network(spark, data_dir), tensors_df, LAST_CONV_LAYER
    )
    scored_df = training.fine_tune(
        read_packed_files(spark, data_dir),
        pretrained_network,
        _create_experiment(spark),
    )
    return scored_df.select(
        "epoch", "path", "split", "label", "electric", "predicted_class", "is_best"
    )
