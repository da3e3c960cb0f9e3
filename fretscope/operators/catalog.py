"""Image catalog queries: typed scans, pagination, lookups and counts."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.domain import LABELS, SOURCES
from fretscope.functions import paths
from fretscope.functions.identity import content_hash
from fretscope.functions.times import (
    MICROS_PER_DAY,
    to_local_date,
    parse_catalog_timestamp,
    format_iso_timestamp,
)
from fretscope.operators.joins import prefilter_by_keys, skew_safe_join
from fretscope.operators.ordering import first_per_key, number_in_order
from fretscope.sources.catalog import (
    INGESTED_MICROS,
    NULL_TIMESTAMP_SENTINEL,
    CatalogVersion,
    ingest_day,
    with_ingested_micros,
)
from fretscope.sources.tables import create_small_df

SOURCE_KEY = ("source", "source_id")
ANY = "any"

# Pages that end within this many rows use a top-k query instead of a full sort of the catalog.
_TOP_K_ROWS = 1000


def typed(catalog: DataFrame) -> DataFrame:
    """Parse the timestamp columns, and add the ingest time as a UTC ISO string and each image's raw-stage path."""
    return catalog.withColumns(
        {name: parse_catalog_timestamp(name) for name in ("acquired_at", "ingested_at")}
    ).withColumns(
        {
            "ingested_iso": format_iso_timestamp("ingested_at"),
            "raw_path": paths.raw_path("source", "label", "original_filename"),
        }
    )


def validate_filter_values(**values: str) -> None:
    """Raise ValueError for an unknown `source` or `label`."""
    for column, value in values.items():
        allowed_values = {"source": SOURCES, "label": LABELS}[column]
        if value not in allowed_values:
            raise ValueError(
                f"the {column} must be one of {', '.join(allowed_values)}, not {value!r}"
            )


def filter_catalog(
    catalog: DataFrame, source: str | None = None, label: str | None = None
) -> DataFrame:
    """Filter records by source and label. None matches any value."""
    for column, value in (("source", source), ("label", label)):
        if value is not None:
            validate_filter_values(**{column: value})
            catalog = catalog.filter(F.col(column) == value)
    return catalog


def page(
    catalog: DataFrame | CatalogVersion,
    source: str | None = None,
    label: str | None = None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Return a page of records, ordered by ingest time and then id, both descending.

    `position` is the row number before the offset is applied. A negative offset skips nothing, and a negative limit
    means no limit. A stored catalog has precomputed timestamps and daily counts, so the page bounds are pushed down to
    the scan. A plain DataFrame requires parsing every timestamp.
    """
    start = max(offset, 0)
    end = math.inf if limit is None or limit < 0 else start + limit
    if isinstance(catalog, CatalogVersion):
        rows, counts_df = (
            filter_catalog(table.read(), source, label)
            for table in (catalog.records, catalog.daily_counts)
        )
        rows, n_preceding = _prune_to_page_days(rows, counts_df, start, end)
    else:
        rows = with_ingested_micros(filter_catalog(catalog, source, label))
        n_preceding = 0
        if end > _TOP_K_ROWS:
            rows, n_preceding = _prune_to_page_days(
                rows, rows.select(ingest_day(), F.lit(1).alias("n")), start, end
            )

    sort_order = [F.desc(INGESTED_MICROS), F.desc("id")]
    if end <= _TOP_K_ROWS:
        position = F.expr(
            f"bigint(row_number() OVER (ORDER BY {INGESTED_MICROS} DESC, id DESC)) + {n_preceding}"
        )
        numbered_df = (
            rows.orderBy(*sort_order)
            .limit(end - n_preceding)
            .withColumn("position", position)
        )
    else:
        numbered_df = number_in_order(rows, sort_order, "position", after=n_preceding)
    page_df = numbered_df.filter(
        (F.col("position") > start) & (F.col("position") <= end)
    )
    return page_df.withColumn(
        "ingested_at",
        F.timestamp_micros(F.nullif(INGESTED_MICROS, F.lit(NULL_TIMESTAMP_SENTINEL))),
    ).drop(INGESTED_MICROS)


def _prune_to_page_days(
    rows: DataFrame, counts_df: DataFrame, start: int, end: float
) -> tuple[DataFrame, int]:
    """Return the rows of the days that a page overlaps and the number of newer rows, using (day, n) counts."""
    if not start and end == math.inf:
        return rows, 0
    days_df = counts_df.groupBy("day").agg(F.sum("n").alias("n"))
    days_df = days_df.withColumn(
        "before", F.expr("sum(n) OVER (ORDER BY day DESC) - n")
    )
    page_days_df = days_df.filter(
        (F.col("before") + F.col("n") > start) & (F.col("before") < end)
    )
    min_day, max_day, n_preceding = page_days_df.agg(
        F.min("day"), F.max("day"), F.min("before")
    ).first()
    if n_preceding is None:
        return rows.limit(0), 0
    return (
        rows.filter(
            F.col(INGESTED_MICROS).between(
                min_day * MICROS_PER_DAY, (max_day + 1) * MICROS_PER_DAY - 1
            )
        ),
        n_preceding,
    )


def record_by_internal_id(catalog: DataFrame, internal_id: str) -> DataFrame:
    """Return the record with this internal id, if any. The filter is pushed down to the Parquet scan."""
    return catalog.filter(F.col("internal_id") == internal_id.lower())


def record_by_source_id(catalog: DataFrame, source: str, source_id: str) -> DataFrame:
    """Return the record with this source and source id, if any. The filter is pushed down to the Parquet scan."""
    return filter_catalog(catalog, source).filter(F.col("source_id") == source_id)


def look_up_internal_ids(catalog: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join requests (request_id, case-insensitive internal_id) to their catalog records and add a `found` flag."""
    return _lookup_by_keys(
        catalog,
        requests_df.withColumn("internal_id", F.lower("internal_id")),
        ["internal_id"],
    )


def look_up_source_ids(catalog: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join requests (request_id, source, source_id) to their catalog records and add a `found` flag."""
    return _lookup_by_keys(catalog, requests_df, list(SOURCE_KEY))


def _lookup_by_keys(
    catalog: DataFrame, requests_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Fetch each distinct key once and join it to its requests. If an import has duplicate keys, use the lowest id."""
    request_keys_df = requests_df.select("request_id", *join_keys)
    matched_df = prefilter_by_keys(catalog, request_keys_df, join_keys).join(
        request_keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    joined_df = skew_safe_join(
        request_keys_df, first_per_key(matched_df, join_keys, ["id"]), join_keys
    )
    return joined_df.withColumn("found", F.col("id").isNotNull())


def counts_by_filter(catalog: DataFrame) -> DataFrame:
    """Count records for every combination of source and label filters, including 'any', in a single scan."""
    counts_df = catalog.groupBy("source", "label").agg(F.count("*").alias("n_images"))
    zero_rows = (
        {"source": source, "label": label, "n_images": 0}
        for source, label in product(SOURCES, LABELS)
    )
    return (
        counts_df.union(
            create_small_df(catalog.sparkSession, zero_rows, counts_df.schema)
        )
        .cube("source", "label")
        .agg(F.sum("n_images").alias("n_images"))
        .fillna(ANY)
        .withColumnsRenamed({"source": "source_filter", "label": "label_filter"})
    )


def class_balance(catalog: DataFrame, target: int = 250) -> DataFrame:
    """Return each label's record count, distinct image count, catalog share and distinct images short of `target`."""
    counts_df = catalog.groupBy("label").agg(
        F.count("*").alias("n_images"),
        F.expr(
            "count(DISTINCT image_hash) + count_if(image_hash IS NULL) AS n_distinct"
        ),
    )
    zero_rows = ({"label": label, "n_images": 0, "n_distinct": 0} for label in LABELS)
    return (
        counts_df.union(
            create_small_df(catalog.sparkSession, zero_rows, counts_df.schema)
        )
        .groupBy("label")
        .agg(
            F.sum("n_images").alias("n_images"), F.sum("n_distinct").alias("n_distinct")
        )
        .withColumn("share", F.expr("try_divide(n_images, sum(n_images) OVER ())"))
        .withColumn("shortfall", F.greatest(target - F.col("n_distinct"), F.lit(0)))
    )


def growth_by_day(catalog: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate records and bytes ingested per label and day in `time_zone`, with a running record count per label."""
    return (
        catalog.groupBy(
            "label",
            to_local_date(parse_catalog_timestamp("ingested_at"), time_zone).alias(
                "day"
            ),
        )
        .agg(
            F.count("*").alias("n_images"), F.sum("filesize_bytes").alias("total_bytes")
        )
        .selectExpr(
            "*",
            "sum(n_images) OVER (PARTITION BY label ORDER BY day) AS running_images",
        )
    )


def find_duplicate_content(catalog: DataFrame) -> DataFrame:
    """Return the records that share an image hash, marking the earliest ingested in each group as the one to keep."""
    hashed_df = catalog.filter("image_hash IS NOT NULL")
    groups_df = hashed_df.groupBy("image_hash").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct(parse_catalog_timestamp("ingested_at"), "id"))["id"].alias(
            "keep_id"
        ),
        F.expr("min(label) != max(label) AS label_conflict"),
    )
    duplicates_df = skew_safe_join(
        hashed_df.select("id", "image_hash"),
        groups_df.filter("n_copies > 1"),
        ["image_hash"],
        "inner",
    )
    return duplicates_df.selectExpr(
        "id",
        "image_hash",
        "n_copies",
        "keep_id",
        "id = keep_id AS is_kept",
        "label_conflict",
    )


def reconcile_with_files(catalog: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the `state` (ok, changed or missing) of every record with a path, plus any uncatalogued raw files.

    Files are hashed before the join, so no image bytes are shuffled.
    """
    records_df = catalog.filter("path IS NOT NULL").select(
        "path", "id", "filesize_bytes", "image_hash"
    )
    file_hashes_df = files_df.select(
        "path", "length", content_hash("content").alias("file_hash")
    )
    reconciled_df = skew_safe_join(records_df, file_hashes_df, ["path"]).selectExpr(
        "path",
        "id",
        """CASE WHEN length IS NULL THEN 'missing'
                WHEN length != filesize_bytes OR file_hash != image_hash THEN 'changed'
                ELSE 'ok' END AS state""",
    )
    raw_paths_df = files_df.select("path").filter(F.col("path").startswith("raw/"))
    uncatalogued_df = raw_paths_df.join(
        records_df.select("path").distinct(), "path", "left_anti"
    )
    return reconciled_df.unionByName(
        uncatalogued_df.withColumn("state", F.lit("uncatalogued")),
        allowMissingColumns=True,
    )
