"""Queries over the image catalog and its incoming records and requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.operators import catalog, catalog_changes
from fretscope.operators.catalog_requests import BY_INTERNAL_ID, BY_SOURCE_ID, DELETE
from fretscope.plans.validation import write_by_verdict
from fretscope.queries.inputs import create_working_catalog
from fretscope.scratch import new_scratch_path
from fretscope.session import run_concurrently
from fretscope.sources.tables import read_table

_LISTINGS = {
    "newest": {"limit": 100, "offset": -1},
    "page": {"source": "UNSPLASH", "label": "electric", "limit": 50, "offset": 20},
    "rest": {"label": "acoustic", "offset": 10},
    "none": {"source": "REDDIT", "limit": 0},
}


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_catalog")


def _read_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_inserts")


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_requests").filter(
        F.col("request_kind") == kind
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog as typed records, with parsed timestamps and each image's raw file path."""
    return catalog.typed(_read_catalog(spark, data_dir)).drop("path", "image_hash")


def catalog_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four catalog listings, newest first, that together exercise the filters, limit and offset."""
    snapshot = create_working_catalog(spark, data_dir).version()
    columns = ("id", "internal_id", "source", "label")

    def build_listing(name: str) -> DataFrame:
        page = catalog.page(snapshot, **_LISTINGS[name])
        return page.select(
            F.lit(name).alias("listing"), "position", *columns, "ingested_at"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(build_listing, name) for name in _LISTINGS]),
    )


def get_by_internal_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each lookup by internal id."""
    results = create_working_catalog(spark, data_dir).look_up_internal_ids(
        _read_requests(spark, data_dir, BY_INTERNAL_ID)
    )
    return results.select(
        "request_id",
        "found",
        "id",
        "source",
        "label",
        "source_id",
        "image_url",
        "original_filename",
    )


def get_by_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each lookup by (source, source_id)."""
    results = create_working_catalog(spark, data_dir).look_up_source_ids(
        _read_requests(spark, data_dir, BY_SOURCE_ID)
    )
    return results.select(
        "request_id",
        "found",
        "id",
        "internal_id",
        "label",
        "image_url",
        "original_filename",
    )


def count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for every combination of the optional source and label filters."""
    return catalog.counts_by_filter(_read_catalog(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's image count and its shortfall against the target of 250 distinct images."""
    return catalog.class_balance(_read_catalog(spark, data_dir))


def catalog_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog growth per class and day in the collector's time zone, Asia/Tokyo."""
    return catalog.growth_by_day(
        _read_catalog(spark, data_dir), "Asia/Tokyo"
    ).withColumnRenamed("day", "tokyo_day")


def catalog_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with duplicate image content, marking the one to keep and any label conflicts."""
    return catalog.find_duplicate_content(_read_catalog(spark, data_dir))


def catalog_file_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the image files, marking each as ok, changed, missing or uncatalogued."""
    return catalog.reconcile_with_files(
        _read_catalog(spark, data_dir), read_table(spark, data_dir, "image_files")
    )


def catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's invalid fields, and write valid and quarantined records to separate partitions."""
    validated = write_by_verdict(
        catalog_changes.validate_records(_read_inserts(spark, data_dir)),
        new_scratch_path(spark, "records"),
    )
    return validated.select("seq", "is_valid", "violations")


def catalog_insert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the incoming records in order, skipping key conflicts, and return each record's outcome and new id."""
    report = create_working_catalog(spark, data_dir).insert_batch(
        _read_inserts(spark, data_dir)
    )
    return report.receipts.select("seq", "outcome", "id")


def catalog_insert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly insert records that violate no unique key, and return each valid record's conflicting catalog ids."""
    conflict_checks = create_working_catalog(spark, data_dir).insert_conflict_free(
        _read_inserts(spark, data_dir)
    )
    return conflict_checks.filter("is_valid").select(
        "seq", "accepted", "internal_id_holder", "source_id_holder"
    )


def insert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, skipped and invalid records in each incoming batch."""
    outcomes = catalog_changes.resolve_inserts(
        _read_inserts(spark, data_dir), _read_catalog(spark, data_dir)
    )
    return catalog_changes.batch_statistics(outcomes)


def catalog_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming records into connected components linked by shared unique keys."""
    return catalog_changes.find_conflict_groups(_read_inserts(spark, data_dir))


def catalog_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return which record, if any, each one deleted."""
    outcomes = create_working_catalog(spark, data_dir).delete(
        _read_requests(spark, data_dir, DELETE)
    )
    return outcomes.select("request_id", "deleted", "id")


def catalog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog from its snapshot by replaying the later inserts and deletes as one ordered sequence."""
    working_catalog = create_working_catalog(spark, data_dir)
    working_catalog.replay(
        _read_inserts(spark, data_dir), _read_requests(spark, data_dir, DELETE)
    )
    return working_catalog.read_with_origin().select(
        "id", "seq", "given_internal_id", "source", "source_id", "label"
    )


def serve_catalog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record that each lookup or delete matches at request time, accounting for interleaved inserts."""
    requests = read_table(spark, data_dir, "catalog_requests")
    results = create_working_catalog(spark, data_dir).serve(
        _read_inserts(spark, data_dir), requests
    )
    record_columns = (
        "id",
        "seq",
        "source",
        "source_id",
        "label",
        "image_url",
        "original_filename",
    )
    return results.select("request_id", "request_kind", "found", *record_columns)
