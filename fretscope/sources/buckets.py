"""Bucketed Parquet tables with Bloom filters, so that key lookups and deletes skip unrelated data.

A join on the bucket key shuffles only the other side. Lookups of up to a few thousand keys use bucket pruning and skip
row groups by Bloom filter. Deletes rewrite only the affected buckets.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope.sources import filesystem
from fretscope.sources.tables import create_small_df

# Maximum keys pushed down to the Parquet reader per scan. At this limit, 1 in 50 non-matching row groups is still read.
MAX_PUSHDOWN_KEYS = 200
_FALSE_POSITIVE_RATE = 0.0001

# Lookups that need more scans fall back to a join, which bounds plan size and driver memory.
_MAX_SCANS = 25

# The largest power of two that Spark allows as a bucket count.
_MAX_BUCKETS = 1 << 16


class BucketSizing(NamedTuple):
    """Approximate rows per bucket after a full table write, and maximum rows per row group."""

    bucket_rows: int = 500_000
    group_rows: int = 20_000

    def buckets_for(self, n_rows: float) -> int:
        return min(
            1 << max(2, int(n_rows // self.bucket_rows).bit_length()), _MAX_BUCKETS
        )


class BucketSegment(NamedTuple):
    """A directory with one file per bucket. `buckets` holds those not superseded by a later rewrite."""

    folder: str
    n_files: int
    rows_per_file: float
    buckets: frozenset[int]

    @property
    def n_rows(self) -> float:
        return self.rows_per_file * len(self.buckets)

    @property
    def pattern(self) -> str:
        if len(self.buckets) == self.n_files:
            return self.folder
        return f"{self.folder}/part-*_{filesystem.combine_globs(f'{bucket:05d}' for bucket in self.buckets)}.*"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by `key`, which should be nearly unique, and sorted by `order` within each file.

    Files are immutable. `changed` writes a new segment under `path` and returns a table that includes it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: str
    sizing: BucketSizing = BucketSizing()
    n_buckets: int = 1
    parts: tuple[BucketSegment, ...] = ()

    def read(self) -> DataFrame:
        return self._scan(self.parts)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `lookup_df`, which is evaluated twice. Null keys never match."""
        n_keys, buckets = self._buckets_of(lookup_df)
        keys_df = lookup_df.select(self.key).dropna()
        # With more keys than row groups, nearly every row group may be read, so multiple scans aren't worthwhile.
        n_row_groups = (
            sum(segment.n_rows for segment in self.parts) / self.sizing.group_rows
        )
        if n_keys <= max(
            MAX_PUSHDOWN_KEYS, min(n_row_groups, _MAX_SCANS * MAX_PUSHDOWN_KEYS)
        ):
            return self._looked_up(keys_df) if n_keys else self._scan([])
        # With more keys than table rows, spreading them over all tasks is better than using the table's few buckets.
        co_partition = n_keys <= self.n_buckets * self.sizing.bucket_rows
        keys_df = (
            keys_df.distinct().repartition(self.n_buckets, self.key)
            if co_partition
            else keys_df.distinct()
        )
        return (
            self._scan_buckets(buckets)
            .join(keys_df, self.key, "left_semi")
            .select(*self.schema.names)
        )

    def changed(
        self, inserts: DataFrame, n_inserts: int, deletes: DataFrame | None = None
    ) -> "BucketedTable":
        """Insert about `n_inserts` rows, delete those matching `deletes` on all its columns, and return the new table.

        Segments up to twice the size of the new one are compacted into it. The segment count therefore grows
        logarithmically with inserts, and the bucket count is recomputed whenever the table has grown by half.
        """
        delete_buckets = (
            frozenset() if deletes is None else self._buckets_of(deletes)[1]
        )
        to_rewrite = []
        retained = []
        n_compacted = n_inserts
        for segment in sorted(self.parts, key=lambda segment: segment.n_rows):
            rewrite_buckets = segment.buckets & delete_buckets
            if segment.n_rows <= 2 * n_compacted:
                rewrite_buckets = segment.buckets
                n_compacted = n_compacted + segment.n_rows
            to_rewrite.append(segment._replace(buckets=rewrite_buckets))
            if rewrite_buckets != segment.buckets:
                retained.append(
                    segment._replace(buckets=segment.buckets - rewrite_buckets)
                )
        n_rows = n_inserts + sum(segment.n_rows for segment in to_rewrite)
        if not n_rows:
            return self
        existing_df = (
            self._scan(to_rewrite).join(deletes, deletes.columns, "left_anti")
            if delete_buckets
            else self._scan(to_rewrite)
        )
        table = (
            self
            if retained
            else replace(self, n_buckets=self.sizing.buckets_for(n_rows))
        )
        segment = table._write(
            inserts.select(*self.schema.names).unionByName(existing_df), n_rows
        )
        return replace(
            table, parts=(*retained, segment) if segment.buckets else tuple(retained)
        )

    def _looked_up(self, keys_df: DataFrame) -> DataFrame:
        """Look up a bounded set of keys by predicate pushdown, batched by bucket so each file is probed for few keys."""
        bucket_key_pairs = sorted(
            set(keys_df.select(self._bucket(), self.key).collect())
        )
        batches = (
            zip(*batch) for batch in batched(bucket_key_pairs, MAX_PUSHDOWN_KEYS)
        )
        scans = (
            self._scan_buckets(frozenset(buckets)).filter(F.col(self.key).isin(*keys))
            for buckets, keys in batches
        )
        return reduce(DataFrame.union, scans)

    def _bucket(self) -> Column:
        """Return the key's bucket ID, using the same hash as `bucketBy`."""
        return F.pmod(F.hash(self.key), F.lit(self.n_buckets))

    def _buckets_of(self, df: DataFrame) -> tuple[int, frozenset[int]]:
        """Return the number of rows with a non-null key, and their bucket IDs."""
        if not self.parts:
            return 0, frozenset()
        count, buckets = (
            df.dropna(subset=[self.key])
            .agg(F.count("*"), F.collect_set(self._bucket()))
            .first()
        )
        return count, frozenset(buckets)

    def _scan_buckets(self, buckets: frozenset[int]) -> DataFrame:
        return self._scan(
            segment._replace(buckets=segment.buckets & buckets)
            for segment in self.parts
        )

    def _scan(self, segments: Iterable[BucketSegment]) -> DataFrame:
        patterns = [segment.pattern for segment in segments if segment.buckets]
        if not patterns:
            return create_small_df(self.spark, [], self.schema)
        location = re.sub(
            r"['\\]", r"\\\g<0>", f"{self.path}/{filesystem.combine_globs(patterns)}"
        )
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
            )
            return self.spark.table(name)

    def _write(self, df: DataFrame, n_rows: float) -> BucketSegment:
        """Write a new segment. The task count divides the bucket count, so one task writes each bucket as one file."""
        folder = uuid.uuid4().hex[:16]
        n_tasks = min(self.sizing.buckets_for(n_rows), self.n_buckets)
        options = {
            "path": f"{self.path}/{folder}",
            "maxRecordsPerFile": 0,
            "parquet.block.row.count.limit": self.sizing.group_rows,
            f"parquet.enable.dictionary#{self.key}": False,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.fpp#{self.key}": _FALSE_POSITIVE_RATE,
            f"parquet.bloom.filter.expected.ndv#{self.key}": min(
                math.ceil(n_rows), self.sizing.group_rows
            ),
        }
        writer = (
            df.repartition(n_tasks, self.key)
            .write.bucketBy(self.n_buckets, self.key)
            .sortBy(self.order)
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.options(**options).saveAsTable(name, "parquet")
        files = filesystem.matching(self.spark, f"{self.path}/{folder}/part-*")
        buckets = frozenset(
            int(file.rpartition("_")[2].partition(".")[0]) for file in files
        )
        return BucketSegment(
            folder, len(buckets), n_rows / max(len(buckets), 1), buckets
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, then drop the table, leaving its files in place.

    Spark supports bucketing only for named tables.
    """
    name = f"fretscope_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
