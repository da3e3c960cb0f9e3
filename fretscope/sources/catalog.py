"""Storage layout of the image catalog: three bucketed tables that together cover all its query patterns.

- `records` is bucketed by internal_id and sorted by ingestion time.
- `source_ids` is a secondary index on the other unique key. It excludes records without a source_id.
- `daily_counts` holds record counts per source, label and day, which are used to find page boundaries.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fretscope import schemas
from fretscope.functions.times import MICROS_PER_DAY, parse_catalog_timestamp
from fretscope.scratch import checkpoint
from fretscope.session import run_concurrently
from fretscope.sources import filesystem
from fretscope.sources.buckets import BucketedTable, BucketSegment, BucketSizing

INGESTED_MICROS = "ingested_micros"

# Placeholder for unparseable timestamps, which occur only in imported records. Sorts before all other values.
NULL_TIMESTAMP_SENTINEL = -(2**62)

VERSION_SCHEMA = schemas.struct(
    table=schemas.STRING,
    n_buckets=schemas.INT,
    folder=schemas.STRING,
    n_files=schemas.INT,
    rows_per_file=schemas.DOUBLE,
    buckets=ArrayType(schemas.INT),
)

_KEYS_SCHEMA = schemas.struct(
    id=schemas.LONG,
    internal_id=schemas.STRING,
    source=schemas.STRING,
    source_id=schemas.STRING,
)
_COUNTS_SCHEMA = schemas.struct(
    source=schemas.STRING, label=schemas.STRING, day=schemas.LONG, n=schemas.LONG
)
_RECORDS_SCHEMA = schemas.struct(
    **{field.name: field.dataType for field in schemas.CATALOG_ROWS},
    **{INGESTED_MICROS: schemas.LONG},
)

# The schema, bucket key and sort column of each table.
_TABLE_LAYOUTS = {
    "records": (_RECORDS_SCHEMA, "internal_id", INGESTED_MICROS),
    "source_ids": (_KEYS_SCHEMA, "source_id", "source_id"),
    "daily_counts": (_COUNTS_SCHEMA, "day", "day"),
}


def with_ingested_micros(records: DataFrame) -> DataFrame:
    """Add INGESTED_MICROS, the epoch microseconds of `ingested_at`, whose strings have varying UTC offsets."""
    return records.withColumn(
        INGESTED_MICROS,
        F.coalesce(
            F.unix_micros(parse_catalog_timestamp("ingested_at")),
            F.lit(NULL_TIMESTAMP_SENTINEL),
        ),
    )


def ingest_day() -> Column:
    """Return the UTC day of INGESTED_MICROS as days since the Unix epoch."""
    return F.expr(
        f"({INGESTED_MICROS} - pmod({INGESTED_MICROS}, {MICROS_PER_DAY})) div {MICROS_PER_DAY} AS day"
    )


class CatalogVersion(NamedTuple):
    """An immutable snapshot of the catalog, which stays readable after later changes."""

    records: BucketedTable
    source_ids: BucketedTable
    daily_counts: BucketedTable

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, sizing: BucketSizing, manifest: list[Row]
    ) -> "CatalogVersion":
        """Load the version under `path` from its manifest, given as VERSION_SCHEMA rows."""

        def load_table(name: str) -> BucketedTable:
            entries = [row for row in manifest if row.table == name]
            segments = tuple(
                BucketSegment(
                    row.folder, row.n_files, row.rows_per_file, frozenset(row.buckets)
                )
                for row in entries
            )
            table_path = f"{filesystem.qualify_path(spark, path)}/{name}"
            return BucketedTable(
                spark,
                table_path,
                *_TABLE_LAYOUTS[name],
                sizing,
                entries[0].n_buckets if entries else 1,
                segments,
            )

        return cls(*map(load_table, cls._fields))

    def folders(self) -> list[dict]:
        """Return this version's manifest as VERSION_SCHEMA rows, one per segment."""
        return [
            {
                "table": name,
                "n_buckets": table.n_buckets,
                **segment._asdict(),
                "buckets": sorted(segment.buckets),
            }
            for name, table in self._asdict().items()
            for segment in table.parts
        ]

    def key_holders(self, lookup_df: DataFrame) -> DataFrame:
        """Return (id, internal_id, source, source_id) of records matching either ID in `lookup_df`, once per match."""
        by_internal_id, by_source_id = run_concurrently(
            lookup_df.sparkSession,
            lambda: self.with_internal_ids(lookup_df),
            lambda: self.source_ids.matching(lookup_df),
        )
        return by_internal_id.select(*_KEYS_SCHEMA.names).unionByName(by_source_id)

    def with_internal_ids(self, lookup_df: DataFrame) -> DataFrame:
        """Return the records whose internal_id is in `lookup_df`, ignoring case."""
        return self.records.matching(
            lookup_df.select(F.lower("internal_id").alias("internal_id"))
        )

    def with_source_ids(self, lookup_df: DataFrame) -> DataFrame:
        """Return the records whose source_id is in `lookup_df`, regardless of source."""
        return self.records.matching(checkpoint(self.source_ids.matching(lookup_df)))

    def with_either_id(self, lookup_df: DataFrame) -> DataFrame:
        """Return the deduplicated union of `with_internal_ids` and `with_source_ids`."""
        resolved_ids = checkpoint(
            self.source_ids.matching(lookup_df).select("internal_id")
        )
        return self.records.matching(
            resolved_ids.union(lookup_df.select(F.lower("internal_id")))
        )

    def changed(
        self, inserts: DataFrame, n_inserts: int, deletes: DataFrame | None = None
    ) -> "CatalogVersion":
        """Write a new version that adds `inserts` (`schemas.CATALOG_ROWS`) and removes the records in `deletes`.

        Both DataFrames are evaluated several times.
        """
        inserts = with_ingested_micros(inserts)
        counts = self.daily_counts.read().union(
            inserts.select("source", "label", ingest_day(), F.lit(1))
        )
        if deletes is not None:
            counts = counts.union(
                deletes.select("source", "label", ingest_day(), F.lit(-1))
            )
        counts = (
            counts.groupBy("source", "label", "day")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )

        def apply_changes(table: BucketedTable, df: DataFrame) -> BucketedTable:
            return table.changed(
                df,
                n_inserts,
                None if deletes is None else deletes.select(table.key, "id"),
            )

        tables = run_concurrently(
            inserts.sparkSession,
            lambda: apply_changes(self.records, inserts),
            lambda: apply_changes(
                self.source_ids, inserts.filter("source_id IS NOT NULL")
            ),
            lambda: replace(self.daily_counts, parts=()).changed(counts, 1),
        )
        return CatalogVersion(*tables)
