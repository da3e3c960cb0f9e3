"""Input readers and model loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from fretscope.models.networks import ImageModel, OnnxNetwork
from fretscope.models.registry import load_deep_network, load_network
from fretscope.operators.shaping import repartition_if_small
from fretscope.plans.catalog import Catalog
from fretscope.scratch import new_scratch_path
from fretscope.sources.folders import PackedFiles
from fretscope.sources.tables import read_table

DEPLOYED_VERSION = "beta"
PRETRAINED_VERSION = "deep18"


def load_deployed_model(spark: SparkSession, data_dir: str) -> ImageModel:
    return load_network(read_table(spark, data_dir, "model_weights"), DEPLOYED_VERSION)


def load_pretrained_network(spark: SparkSession, data_dir: str) -> OnnxNetwork:
    return load_deep_network(
        read_table(spark, data_dir, "pretrained_networks"), PRETRAINED_VERSION
    )


def read_annotated_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "annotated_images"))


def read_packed_files(spark: SparkSession, data_dir: str) -> PackedFiles:
    return PackedFiles(read_table(spark, data_dir, "image_files"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "event_logs"))


def read_inference_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_events")


def create_working_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a scratch catalog that imports ``image_catalog`` on first use. A persistent catalog imports it only once."""
    return Catalog(
        spark,
        new_scratch_path(spark, "catalog"),
        initial=read_table(spark, data_dir, "image_catalog"),
    )
