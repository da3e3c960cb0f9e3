"""Queries that publish split manifests and describe the published dataset versions."""

from pyspark.sql import DataFrame, SparkSession

from fretscope.operators import datasets
from fretscope.plans.datasets import (
    export_manifests,
    register_versions,
    restore_versions,
)
from fretscope.queries.inputs import read_packed_files
from fretscope.scratch import new_scratch_path
from fretscope.sources.tables import read_table


def export_split_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the catalog's images to train, val and test by URL, and publish the manifests as CSV."""
    return export_manifests(
        read_table(spark, data_dir, "image_catalog"), new_scratch_path(spark, "export")
    )


def dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each published dataset's content, so that a run can reference the exact data it used."""
    return register_versions(
        read_table(spark, data_dir, "split_manifests"),
        new_scratch_path(spark, "versions"),
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's distribution across train, val and test for each dataset version."""
    return datasets.split_balance(read_table(spark, data_dir, "split_manifests"))


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images added, removed, relabelled or moved to another split between consecutive dataset versions."""
    return datasets.diff_versions(read_table(spark, data_dir, "split_manifests"))


def restore_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every dataset version's split folders, and return each manifest row's source and restored paths."""
    manifests, catalog = (
        read_table(spark, data_dir, name)
        for name in ("split_manifests", "image_catalog")
    )
    scratch_dir = new_scratch_path(spark, "restoration")
    return restore_versions(
        manifests,
        catalog,
        read_packed_files(spark, data_dir),
        f"{scratch_dir}/data",
        scratch_dir,
    )
