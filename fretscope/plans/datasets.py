"""Jobs that export split manifests, register dataset versions, and restore their folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.domain import SPLIT_FOLDERS
from fretscope.functions.identity import content_hash
from fretscope.operators import datasets
from fretscope.scratch import checkpoint
from fretscope.sources.folders import FileSource, FolderTree
from fretscope.sources.store import Table

# Use RFC 4180 quoting and disable whitespace trimming so that any URL round-trips unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_manifest_csvs(
    manifest_df: DataFrame, path: str, token: str = ""
) -> DataFrame:
    """Write the manifest as CSV files with a header, one folder per `split`, and return the rows read back from them."""
    table = Table(
        manifest_df.sparkSession,
        path,
        partition_by=["list"],
        file_format="csv",
        options=_CSV_OPTIONS,
    )
    # Spark omits partition columns from the data files, so partition by a copy of `split`.
    return table.replace(manifest_df.withColumn("list", F.col("split")), token).drop(
        "list"
    )


def export_manifests(catalog: DataFrame, output: str) -> DataFrame:
    """Export each image's URL, label and split, plus counts per label and split and the records that have no URL."""
    spark = catalog.sparkSession
    assigned_df = datasets.assign_splits_by_url(catalog)
    write_manifest_csvs(
        assigned_df.select(*datasets.MANIFEST_COLUMNS), f"{output}/manifests"
    )
    Table(spark, f"{output}/without_url").replace(
        catalog.filter("image_url IS NULL").select("id", "internal_id")
    )
    Table(spark, f"{output}/counts").replace(
        assigned_df.groupBy("label", "split").agg(F.count("*").alias("n_images"))
    )
    return assigned_df


def register_versions(manifests_df: DataFrame, path: str) -> DataFrame:
    """Write the registry of all dataset versions and their fingerprints."""
    return Table(manifests_df.sparkSession, path).replace(
        datasets.build_version_registry(manifests_df)
    )


def restore_versions(
    manifests_df: DataFrame,
    catalog: DataFrame,
    source: FileSource,
    target_root: str,
    output: str,
) -> DataFrame:
    """Rebuild each published version's six split folders under {target_root}/version-{name}, to reproduce a past run.

    Manifests contain no image data, so each URL is resolved to a file through the catalog. Returns the result of
    `datasets.restoration`, which is also written to {output}/restored once all files are copied. Invalid rows, and rows
    whose image is unknown or missing, are written to {output}/left_out with the reason. A rerun completes any partially
    restored folders.
    """
    spark = manifests_df.sparkSession
    hashes_df = checkpoint(
        source.read_all().select(
            "path", "length", content_hash("content").alias("image_hash")
        )
    )
    restore_plan_df = checkpoint(datasets.restoration(manifests_df, catalog, hashes_df))
    target_tree = FolderTree(spark, target_root)
    for (version_folder,) in (
        manifests_df.select("dataset_version")
        .distinct()
        .select(_version_folder())
        .collect()
    ):
        target_tree.make_folders(
            f"{version_folder}/{folder}" for folder in SPLIT_FOLDERS
        )
    new_path = F.concat_ws("/", _version_folder(), "restored_path").alias("new_path")
    source.copy_files(
        restore_plan_df.filter("path IS NOT NULL").select("path", "length", new_path),
        None,
        target_tree,
    )

    key_columns = "dataset_version", *datasets.MANIFEST_COLUMNS
    invalid_df = manifests_df.withColumn(
        "reason", datasets.manifest_line_error()
    ).filter("reason IS NOT NULL")
    unmatched_df = restore_plan_df.filter("path IS NULL").select(
        *key_columns, "outcome", "n_lines"
    )
    excluded_df = (
        invalid_df.groupBy(*key_columns, "reason")
        .agg(F.count("*").alias("n_lines"))
        .union(unmatched_df)
    )
    Table(spark, f"{output}/left_out").replace(excluded_df)
    return Table(spark, f"{output}/restored").replace(
        restore_plan_df.drop("length").withColumnRenamed("path", "source_path")
    )


def _version_folder() -> Column:
    return F.concat(F.lit("version-"), F.url_encode("dataset_version"))
