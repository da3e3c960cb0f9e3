"""Queries over the image files. Those that need a directory tree first unpack the table into one."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.domain import CURATED_FOLDERS, SPLIT_FOLDERS
from fretscope.functions.times import parse_catalog_timestamp
from fretscope.operators import files
from fretscope.plans import collection
from fretscope.queries.inputs import read_packed_files, create_working_catalog
from fretscope.scratch import new_scratch_path
from fretscope.sources.tables import read_table

# Listing name -> (folder, extensions, recursive).
_LISTINGS = {
    "all": ("", None, True),
    "raw_images": ("raw", ["JPG", ".jpeg", ".PNG", "webp"], True),
    "flat": ("raw/unsplash/electric", [".jpg"], False),
    "none": ("", [], True),
}

# (directory, source, label) for each ingest_directory call. The last call repeats the first.
_DIRECTORY_CALLS = (
    ("raw/unsplash/acoustic", "UNSPLASH", "acoustic"),
    ("raw/unsplash/electric", "UNSPLASH", "electric"),
    ("raw/flea_market/electric", "MYSELF", "electric"),
    ("raw/unsplash/acoustic", "UNSPLASH", "acoustic"),
)

_FILE_METADATA_COLUMNS = (
    "path",
    "source",
    "label",
    "source_id",
    "width",
    "height",
    "filesize_bytes",
    "image_hash",
)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four file listings with sizes: flat and recursive, with and without extension filters."""
    file_source = read_packed_files(spark, data_dir).unpack(
        f"{new_scratch_path(spark, 'listing')}/data"
    )
    listings = [
        file_source.list_files(
            folder, extensions=extensions, recursive=recursive
        ).withColumn("listing", F.lit(name))
        for name, (folder, extensions, recursive) in _LISTINGS.items()
    ]
    return reduce(DataFrame.union, listings).selectExpr(
        "listing", "path", "length AS size_bytes"
    )


def init_data_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sixteen folders of a data root, and return the collection's file count and total bytes for each."""
    collection.init_layout(spark, new_scratch_path(spark, "data"))
    return files.folder_report(read_table(spark, data_dir, "image_files"))


def layout_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stage, source, split and label from each file path. They are null for files outside the layout."""
    return files.with_layout_columns(
        read_table(spark, data_dir, "image_files").select("path")
    )


def extract_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file name into stem and suffix, and infer the source id from it."""
    return files.with_name_parts(
        read_table(spark, data_dir, "image_files").select("path")
    )


def probe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's hash, size, format, dimensions and channels, and whether it is valid classifier input."""
    return files.with_image_metadata(read_table(spark, data_dir, "image_files")).select(
        "path",
        "image_hash",
        "file_size_bytes",
        "image_format",
        "width",
        "height",
        "num_channels",
        "is_valid",
    )


def ingest_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new images from the raw folders into the catalog, and return each file's outcome."""
    scratch_dir = new_scratch_path(spark, "ingest")
    file_source = read_packed_files(spark, data_dir).unpack(f"{scratch_dir}/data")
    outcomes = collection.ingest(
        spark,
        file_source.root,
        f"{scratch_dir}/catalog",
        read_table(spark, data_dir, "image_catalog"),
    )
    return outcomes.select(
        *_FILE_METADATA_COLUMNS,
        parse_catalog_timestamp("acquired_at").alias("acquired_at"),
        "outcome",
        "id",
    )


def ingest_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest directories sequentially into one catalog with a given source and label; return each file's outcome."""
    file_source = read_packed_files(spark, data_dir).unpack(
        f"{new_scratch_path(spark, 'ingest')}/data"
    )
    catalog = create_working_catalog(spark, data_dir)
    outcomes = [
        collection.ingest_directory(file_source, *args, catalog).withColumn(
            "call_no", F.lit(call_no)
        )
        for call_no, args in enumerate(_DIRECTORY_CALLS, start=1)
    ]
    return reduce(DataFrame.union, outcomes).select(
        "call_no", *_FILE_METADATA_COLUMNS, "outcome", "id"
    )


def source_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inferred source ids shared by multiple raw files, which could make ingestion skip a distinct image."""
    return files.find_source_id_collisions(
        collection.list_raw_candidates(read_packed_files(spark, data_dir))
    )


def curate_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid raw images into the curated stage, and return each raw file's outcome and destination."""
    scratch_dir = new_scratch_path(spark, "curation")
    return collection.curate(
        spark, read_packed_files(spark, data_dir), f"{scratch_dir}/data", scratch_dir
    ).drop("reason", "length")


def build_split_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train, val and test folders from the curated files, keeping identical files in the same split."""
    scratch_dir = new_scratch_path(spark, "splits")
    return collection.build_splits(
        spark, read_packed_files(spark, data_dir), f"{scratch_dir}/data", scratch_dir
    )


def split_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images in the manually built splits that leak across splits, have conflicting labels or are not curated."""
    return files.find_split_violations(
        read_packed_files(spark, data_dir).select(CURATED_FOLDERS + SPLIT_FOLDERS)
    )
