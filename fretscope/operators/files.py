"""Metadata extraction and curation for image files.

Only `apply_per_distinct_content` shuffles file contents; all other operators reduce them to metadata first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.domain import LABELS, LAYOUT_FOLDERS, SPLITS
from fretscope.functions import paths
from fretscope.functions.identity import assign_split, content_hash
from fretscope.functions.rules import record_violations
from fretscope.functions.times import format_iso_timestamp
from fretscope.imaging.headers import with_image_header
from fretscope.operators.catalog import SOURCE_KEY
from fretscope.operators.joins import not_in, skew_safe_join
from fretscope.scratch import checkpoint
from fretscope.session import get_parallelism
from fretscope.sources.tables import create_small_df

CURATION_SCHEMA = schemas.struct(
    **dict.fromkeys(
        (
            "path",
            "label",
            "image_hash",
            "outcome",
            "kept_path",
            "curated_path",
            "reason",
        ),
        schemas.STRING,
    ),
    length=schemas.LONG,
)

# Change detection: a file is considered unchanged if all of these columns are unchanged.
FILE_VERSION_COLUMNS = ["path", "length", "modified_at"]

FILE_METADATA_SCHEMA = schemas.struct(
    path=schemas.STRING,
    length=schemas.LONG,
    modified_at=schemas.TIMESTAMP,
    width=schemas.INT,
    height=schemas.INT,
    image_hash=schemas.STRING,
)


def with_layout_columns(files: DataFrame) -> DataFrame:
    """Add file_name and in_layout, plus stage, source, split and label from the path (null outside the layout)."""
    with_layout_flag = files.withColumns(
        {
            "file_name": paths.file_name("path"),
            "in_layout": paths.is_direct_child("path", LAYOUT_FOLDERS),
        }
    )
    with_stage = with_layout_flag.withColumn(
        "stage", F.when(F.col("in_layout"), paths.path_segment("path", 1))
    )
    return with_stage.withColumns(
        {
            "source": F.when(F.col("stage") == "raw", paths.path_segment("path", 2)),
            "split": F.when(F.col("stage") == "splits", paths.path_segment("path", 2)),
            "label": F.when(F.col("in_layout"), paths.path_segment("path", -2)),
        }
    )


def with_name_parts(files: DataFrame) -> DataFrame:
    """Add the file name's stem and suffix, whether it `matched` the photo site's pattern, and the inferred source_id."""
    name = paths.file_name("path")
    return files.withColumns(
        {"stem": paths.stem(name), "suffix": paths.suffix(name)}
    ).withColumns(
        {
            "matched": paths.extract_download_id("stem").isNotNull(),
            "source_id": paths.infer_source_id("stem"),
        }
    )


def folder_report(listing: DataFrame) -> DataFrame:
    """Return the file count and total bytes of each layout folder (non-recursive), including empty folders."""
    sizes = listing.select(paths.folder("path").alias("folder"), "length").filter(
        F.col("folder").isin(*LAYOUT_FOLDERS)
    )
    expected = create_small_df(
        listing.sparkSession,
        ({"folder": folder} for folder in LAYOUT_FOLDERS),
        sizes.schema,
    )
    return (
        sizes.union(expected)
        .groupBy("folder")
        .agg(
            F.count("length").alias("n_files"),
            F.expr("coalesce(sum(length), 0) AS total_bytes"),
        )
        .select(
            "folder",
            paths.path_segment("folder", 1).alias("stage"),
            "n_files",
            "total_bytes",
        )
    )


def with_image_metadata(files: DataFrame) -> DataFrame:
    """Add image_hash, file_size_bytes and the header fields. Without a header, the format falls back to the suffix."""
    format_from_suffix = F.upper(
        F.substr(paths.suffix(paths.file_name("path")), F.lit(2))
    )
    return with_image_header(files).withColumns(
        {
            "image_hash": content_hash("content"),
            "file_size_bytes": F.length("content").cast("long"),
            "image_format": F.coalesce("image_format", format_from_suffix),
        }
    )


def apply_per_distinct_content(
    files: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-wise `transform` once per distinct content, replacing `content` with image_hash and the new columns.

    Intended for work that costs far more than shuffling the bytes, such as model inference. The distinct contents are
    repartitioned evenly across all cores.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    hashed = files.withColumn(
        "image_hash", F.coalesce(content_hash("content"), F.lit(""))
    )
    distinct = hashed.select("image_hash", "content").dropDuplicates(["image_hash"])
    transformed = checkpoint(
        transform(
            distinct.repartition(-(-get_parallelism(spark) // cores) * cores)
        ).drop("content")
    )
    joined = skew_safe_join(
        checkpoint(hashed.drop("content")), transformed, ["image_hash"]
    )
    return joined.withColumn("image_hash", F.nullif("image_hash", F.lit("")))


def file_facts(files: DataFrame) -> DataFrame:
    """Extract the file metadata that the catalog needs, conforming to `FILE_METADATA_SCHEMA`."""
    return with_image_metadata(files).select(*FILE_METADATA_SCHEMA.names)


def with_source_and_label(raw_files: DataFrame) -> DataFrame:
    """Add the source and label parsed from a raw-stage path."""
    return raw_files.withColumns(
        {
            "source": F.upper(paths.path_segment("path", 2)),
            "label": paths.path_segment("path", 3),
        }
    )


def to_catalog_records(file_metadata: DataFrame) -> DataFrame:
    """Build a catalog record for each file, with `violations` but no ids yet. Unreadable files have null dimensions."""
    records = with_name_parts(file_metadata).select(
        F.lit(None).cast("string").alias("internal_id"),
        *SOURCE_KEY,
        "label",
        paths.file_name("path").alias("original_filename"),
        format_iso_timestamp("modified_at").alias("acquired_at"),
        format_iso_timestamp(F.current_timestamp()).alias("ingested_at"),
        "width",
        "height",
        F.col("length").alias("filesize_bytes"),
        "path",
        "image_hash",
    )
    return records.withColumn("violations", record_violations())


def with_ingest_outcome(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `outcome` to `to_catalog_records` output. For each new key, the first readable file by path is inserted."""
    first_paths = (
        records.filter("size(violations) = 0")
        .groupBy(*SOURCE_KEY)
        .agg(F.min("path").alias("path"))
    )
    inserts = not_in(first_paths, catalog, SOURCE_KEY).select(
        "path", F.lit("inserted").alias("outcome")
    )
    outcome = F.expr(
        "coalesce(outcome, if(size(violations) = 0, 'skipped', 'unreadable'))"
    )
    return records.join(inserts, "path", "left").withColumn("outcome", outcome)


def find_source_id_collisions(raw_files: DataFrame) -> DataFrame:
    """Return source keys shared by multiple raw files. If n_contents > 1, ingestion would skip a distinct image."""
    per_content = (
        with_name_parts(with_source_and_label(raw_files))
        .groupBy(*SOURCE_KEY, content_hash("content"))
        .agg(
            F.count("*").alias("n_files"),
            F.min("path").alias("first_path"),
            *[F.bool_or(F.col("label") == label).alias(label) for label in LABELS],
        )
    )
    per_key = per_content.groupBy(*SOURCE_KEY).agg(
        F.sum("n_files").alias("n_files"),
        F.count("*").alias("n_contents"),
        sum(F.bool_or(label).cast("long") for label in LABELS).alias("n_labels"),
        F.min("first_path").alias("first_path"),
    )
    return per_key.filter("n_files > 1")


def extract_curation_metadata(raw_files: DataFrame) -> DataFrame:
    """Extract the metadata that `curation` requires from each raw file."""
    return with_image_metadata(with_layout_columns(raw_files)).select(
        *FILE_VERSION_COLUMNS, "label", "image_hash", "is_valid", "defect"
    )


def curation(metadata: DataFrame) -> DataFrame:
    """Deduplicate images by hash, keeping the oldest valid copy and assigning it a path in the curated stage.

    If retained files with the same label share a name, the oldest keeps it and the others are named by source and
    hash. Each such window partition has at most one file per source.
    """
    oldest = (
        metadata.filter("is_valid")
        .groupBy("image_hash")
        .agg(F.expr("min(struct(modified_at, path, label)) AS file"))
    )
    retained = oldest.select("image_hash", "file.*").withColumn(
        "name", paths.file_name("path")
    )
    is_first = F.expr(
        "row_number() OVER (PARTITION BY label, name ORDER BY modified_at, path) = 1"
    )
    fallback_name = F.concat(
        paths.path_segment("path", 2), F.lit("-"), "image_hash", paths.suffix("name")
    )
    target_path = paths.curated_path(
        "label", F.when(is_first, F.col("name")).otherwise(fallback_name)
    )
    targets = retained.select(
        "image_hash", F.col("path").alias("kept_path"), target_path.alias("place")
    )
    return skew_safe_join(metadata, targets, ["image_hash"]).selectExpr(
        "path",
        "label",
        "image_hash",
        "CASE WHEN NOT is_valid THEN 'invalid' WHEN path = kept_path THEN 'kept' ELSE 'duplicate' END AS outcome",
        "kept_path",
        "if(path = kept_path, place, NULL) AS curated_path",
        "if(path != kept_path, 'copy_of_kept_file', defect) AS reason",
        "length",
    )


def with_split(curated_files: DataFrame) -> DataFrame:
    """Add label, image_hash, split and split_path. Splitting by content hash keeps duplicates in the same split."""
    hashed = curated_files.withColumns(
        {"label": paths.path_segment("path", -2), "image_hash": content_hash("content")}
    )
    assigned = hashed.withColumn("split", assign_split("image_hash"))
    return assigned.withColumn(
        "split_path", paths.split_path("split", "label", paths.file_name("path"))
    )


def find_split_violations(files: DataFrame) -> DataFrame:
    """Check curated and split files for images that leak across splits, have both labels, or were never curated."""
    count_columns = [f"n_{split}" for split in SPLITS]
    has_label = [
        F.bool_or((F.col("stage") == "splits") & (F.col("label") == label))
        for label in LABELS
    ]
    return (
        with_layout_columns(files)
        .groupBy(content_hash("content").alias("image_hash"))
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(name)
                for split, name in zip(SPLITS, count_columns)
            ],
            F.least(*has_label).alias("label_conflict"),
            F.expr("NOT bool_or(stage = 'curated') AS not_curated"),
        )
        .withColumn(
            "n_splits", sum((F.col(name) > 0).cast("int") for name in count_columns)
        )
        .filter("n_splits > 1 OR n_splits = 1 AND (label_conflict OR not_curated)")
        .selectExpr(
            "image_hash",
            *count_columns,
            "n_splits > 1 AS in_several_splits",
            "label_conflict",
            "not_curated",
        )
    )
