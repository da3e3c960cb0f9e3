"""Image collection pipeline: ingest raw files into the catalog, curate them, and build the dataset splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.domain import (
    CURATED_FOLDERS,
    IMAGE_EXTENSIONS,
    LAYOUT_FOLDERS,
    RAW_FOLDERS,
    SPLIT_FOLDERS,
)
from fretscope.operators import files
from fretscope.operators.catalog import validate_filter_values
from fretscope.operators.joins import prefilter_by_keys
from fretscope.plans.catalog import Catalog
from fretscope.scratch import checkpoint
from fretscope.session import run_concurrently
from fretscope.sources.folders import FileSource, FolderTree
from fretscope.sources.store import Table


def init_layout(spark: SparkSession, data_root: str) -> FolderTree:
    """Create any missing folders for the three stages under `data_root`."""
    tree = FolderTree(spark, data_root)
    tree.make_folders(LAYOUT_FOLDERS)
    return tree


def list_raw_candidates(source: FileSource) -> DataFrame:
    """Read the files with an image extension from the raw folders, non-recursively."""
    return source.read_files(*RAW_FOLDERS, extensions=IMAGE_EXTENSIONS)


def ingest(
    spark: SparkSession,
    data_root: str,
    catalog_path: str,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Add new raw images to the catalog, creating it if needed. Return the outcome for each candidate file."""
    tree = init_layout(spark, data_root)
    catalog = Catalog(spark, catalog_path, initial_df)
    listing_df = tree.list_files(*RAW_FOLDERS, extensions=IMAGE_EXTENSIONS)
    metadata_df, _ = run_concurrently(
        spark,
        lambda: _load_file_metadata(tree, listing_df, catalog.file_facts),
        catalog.version,
    )
    return catalog.add_files(files.with_source_and_label(metadata_df))


def _load_file_metadata(
    tree: FolderTree, listing_df: DataFrame, cache_table: Table
) -> DataFrame:
    """Return metadata for the listed files, reading only new or changed files and caching the results for later runs."""
    if not cache_table.exists():
        return cache_table.append(files.file_facts(tree.with_content(listing_df)))
    listing_df = checkpoint(listing_df)
    joined_df = checkpoint(
        listing_df.join(
            prefilter_by_keys(cache_table.read(), listing_df, ["path"]),
            files.FILE_VERSION_COLUMNS,
            "left",
        )
    )
    uncached_df = joined_df.filter("image_hash IS NULL").select(
        *files.FILE_VERSION_COLUMNS
    )
    return joined_df.filter("image_hash IS NOT NULL").union(
        cache_table.append(files.file_facts(tree.with_content(uncached_df)))
    )


def ingest_directory(
    tree: FolderTree, directory: str, source: str, label: str, catalog: Catalog
) -> DataFrame:
    """Ingest one directory non-recursively, using the given source and label regardless of the directory name.

    A missing directory is treated as empty. Returns the outcome for each candidate file.
    """
    validate_filter_values(source=source, label=label)
    metadata_df = checkpoint(
        files.file_facts(tree.read_files(directory, extensions=IMAGE_EXTENSIONS))
    )
    return catalog.add_files(
        metadata_df.withColumns({"source": F.lit(source), "label": F.lit(label)})
    )


def select_for_curation(
    spark: SparkSession, source: FileSource, output: str, token: str = ""
) -> DataFrame:
    """Mark each raw file as kept, invalid or duplicate, and write the decisions and reasons partitioned by outcome."""
    curation_table = Table(
        spark, f"{output}/curation", files.CURATION_SCHEMA, partition_by=["outcome"]
    )
    return curation_table.replace(
        lambda: files.curation(
            checkpoint(files.extract_curation_metadata(list_raw_candidates(source)))
        ),
        token,
    )


def curate(
    spark: SparkSession, source: FileSource, target_root: str, output: str
) -> DataFrame:
    """Copy the valid, deduplicated images from the raw stage to the curated stage under `target_root`."""
    decisions_df = select_for_curation(spark, source, output)
    selected_df = decisions_df.filter("outcome = 'kept'").selectExpr(
        "path", "length", "curated_path AS new_path"
    )
    target_tree = FolderTree(spark, target_root)
    target_tree.make_folders(CURATED_FOLDERS)
    source.copy_files(selected_df, RAW_FOLDERS, target_tree)
    return decisions_df


def build_splits(
    spark: SparkSession, source: FileSource, target_root: str, output: str
) -> DataFrame:
    """Copy the curated files to the train, val and test folders under `target_root`, and record each destination."""
    assigned_df = files.with_split(source.read_files(*CURATED_FOLDERS))
    target_tree = FolderTree(spark, target_root)
    target_tree.make_folders(SPLIT_FOLDERS)
    passthrough_columns = "label", "image_hash", "split"
    copies_df = assigned_df.selectExpr(
        "split_path AS path", "content", "path AS origin", *passthrough_columns
    )
    listing_df = target_tree.written(
        copies_df, "origin", *passthrough_columns
    ).selectExpr("origin AS path", *passthrough_columns, "path AS split_path")
    return Table(spark, f"{output}/splits").replace(listing_df)
