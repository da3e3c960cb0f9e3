"""Persistent image catalog. Every write is atomic and preserves both unique key constraints."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators import catalog as reads
from fretscope.operators import catalog_changes as changes
from fretscope.operators import catalog_requests, files
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.session import run_concurrently
from fretscope.sources.buckets import BucketSizing
from fretscope.sources.catalog import VERSION_SCHEMA, CatalogVersion
from fretscope.sources.store import Commit, Table
from fretscope.sources.tables import create_small_df

logger = logging.getLogger(__name__)

_RECEIPT_SCHEMA = schemas.struct(
    seq=schemas.LONG,
    batch_id=schemas.LONG,
    outcome=schemas.STRING,
    id=schemas.LONG,
    given_internal_id=schemas.STRING,
    held_by_catalog=schemas.BOOLEAN,
)


class InsertRejectedError(ValueError):
    """Raised when a strict insert fails. `offenders` holds the rejected records and the conflicting catalog rows."""

    def __init__(self, violations_df: DataFrame):
        first_violation = violations_df.orderBy("seq").first().asDict()
        super().__init__(
            f"{violations_df.count()} records are invalid or break a unique key; the first is {first_violation}"
        )
        self.offenders = violations_df


@dataclass(frozen=True)
class InsertReport:
    """Result of a batch insert: one receipt per incoming record, and the counts by outcome."""

    receipts: DataFrame
    inserted: int = 0
    skipped: int = 0
    invalid: int = 0


class Catalog:
    """Versioned catalog stored at `path`, along with its receipt and quarantine tables.

    On first use, a new catalog imports the `initial` rows, such as an export of a legacy store. Each write fetches the
    existing records with matching keys, resolves conflicts against them, and writes new files. It becomes visible once
    its folder list is committed to `versions`. Writes that take a `token` are idempotent: retrying with the same token
    skips completed steps and finishes an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        sizing: BucketSizing = BucketSizing(),
    ):
        self.spark = spark
        self.path = path
        self.initial = initial
        self.sizing = sizing
        self.versions = Table(spark, f"{path}/versions", VERSION_SCHEMA)
        self.receipts = Table(spark, f"{path}/receipts", _RECEIPT_SCHEMA)
        self.invalid_records = Table(spark, f"{path}/invalid_records")
        self.unreadable_files = Table(spark, f"{path}/unreadable_files")
        self.file_facts = Table(spark, f"{path}/file_facts", files.FILE_METADATA_SCHEMA)
        self.deletions = Table(spark, f"{path}/deletions")
        self.answers = Table(spark, f"{path}/answers")
        self._opened: dict[Commit, CatalogVersion] = {}

    def version(self, before: str = "") -> CatalogVersion:
        """Return the current version, or the version preceding the commit whose token is `before`."""
        commit = self._last_commit(before)
        if commit is None:
            return CatalogVersion.of(self.spark, self.path, self.sizing, [])
        if commit not in self._opened:
            folders = self.versions.read(before).collect()
            self._opened = {
                commit: CatalogVersion.of(self.spark, self.path, self.sizing, folders)
            }
        return self._opened[commit]

    def last_id(self, before: str = "") -> int:
        """Return the highest id ever assigned. This high-water mark is saved with each commit so ids are never reused."""
        commit = self._last_commit(before)
        return commit.mark if commit else 0

    def read(self, before: str = "") -> DataFrame:
        """Return all records of the version selected by `before` (see `version`)."""
        return self.version(before).records.read().select(*schemas.CATALOG.names)

    def read_with_origin(self) -> DataFrame:
        """Return the current records with their original `seq` and their caller-supplied internal id, if any."""
        given_id_expr = "if(id_was_given, internal_id, NULL) AS given_internal_id"
        return (
            self.version()
            .records.read()
            .selectExpr(*schemas.CATALOG.names, "seq", given_id_expr)
        )

    def get_by_internal_id(self, internal_id: str) -> Row | None:
        """Look up a record by internal id. Reads one bucket, and almost always a single row group."""
        return next(
            iter(reads.record_by_internal_id(self.read(), internal_id).collect()), None
        )

    def get_by_source_id(self, source: str, source_id: str) -> Row | None:
        """Look up a record by source id, using one bucket of the source id index."""
        index_rows = reads.record_by_source_id(
            self.version().source_ids.read(), source, source_id
        ).collect()
        return (
            self.get_by_internal_id(min(index_rows).internal_id) if index_rows else None
        )

    def look_up_internal_ids(self, requests_df: DataFrame) -> DataFrame:
        """Return `found` and the record's columns for each request (request_id, case-insensitive internal_id)."""
        return reads.look_up_internal_ids(
            checkpoint(self.version().with_internal_ids(requests_df)), requests_df
        )

    def look_up_source_ids(self, requests_df: DataFrame) -> DataFrame:
        """Return `found` and the record's columns for each request (request_id, source, source_id)."""
        return reads.look_up_source_ids(
            checkpoint(self.version().with_source_ids(requests_df)), requests_df
        )

    def page(
        self,
        source: str | None = None,
        label: str | None = None,
        limit: int | None = None,
        offset: int = 0,
    ) -> DataFrame:
        """Return a page of records (see `operators.catalog.page`), reading only the row groups for the days it spans."""
        return reads.page(self.version(), source, label, limit, offset).select(
            "position", *schemas.CATALOG.names
        )

    def count(self, source: str | None = None, label: str | None = None) -> int:
        """Count the records for a source and label from the daily counts, without a scan. None matches any value."""
        return (
            reads.filter_catalog(self.version().daily_counts.read(), source, label)
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )

    def insert_batch(self, incoming_df: DataFrame, token: str = "") -> InsertReport:
        """Insert records in `seq` order, skipping key conflicts and quarantining invalid records."""
        resolved_df, _ = run_concurrently(
            self.spark,
            lambda: changes.resolve_inserts(
                incoming_df, checkpoint(self.version(token).key_holders(incoming_df))
            ),
            lambda: self._quarantine(incoming_df, token),
        )
        outcomes_df, counts = changes.assign_new_ids(
            resolved_df, "seq", self.last_id(token)
        )
        self._change(
            self._accepted(incoming_df, outcomes_df, token),
            counts["inserted"],
            token=token,
        )
        logger.info("batch insert into %s: %s", self.path, dict(counts))
        return InsertReport(self.receipts.append(outcomes_df, token), **counts)

    def insert_strict(self, incoming_df: DataFrame) -> DataFrame:
        """Insert all records and return their (seq, id), or raise `InsertRejectedError` and insert none."""
        return self._insert_checked(incoming_df, self._strict_checks(incoming_df))

    def insert_conflict_free(self, incoming_df: DataFrame) -> DataFrame:
        """Insert only the records that pass the strict checks. Return each record's checks and new `id`, if any."""
        checks_df = self._strict_checks(incoming_df)
        return checks_df.join(
            self._insert_checked(incoming_df, checks_df.filter("is_clear")),
            "seq",
            "left",
        )

    def add_files(self, file_metadata_df: DataFrame, token: str = "") -> DataFrame:
        """Insert the files whose key is new, quarantine the unreadable ones, and return each file's outcome.

        The input must have the `files.FILE_METADATA_SCHEMA` columns plus source and label.
        """
        records_df = files.to_catalog_records(file_metadata_df)
        unreadable_df = records_df.filter("size(violations) > 0").select(
            "path", "image_hash", "violations"
        )
        resolved_df, _ = run_concurrently(
            self.spark,
            lambda: files.with_ingest_outcome(
                records_df, self.version(token).source_ids.matching(records_df)
            ),
            lambda: self.unreadable_files.append_new(
                unreadable_df, ["path", "image_hash"], token
            ),
        )
        outcomes_df, counts = changes.assign_new_ids(
            resolved_df, "path", self.last_id(token)
        )
        added_df = changes.to_catalog_rows(
            outcomes_df.filter("id IS NOT NULL"), self._salt(token)
        )
        self._change(added_df, counts["inserted"], token=token)
        logger.info("files offered to %s: %s", self.path, dict(counts))
        return outcomes_df

    def delete(self, requests_df: DataFrame, token: str = "") -> DataFrame:
        """Delete the records matching the requests (request_id, internal_id). Store and return each request's outcome."""
        matched_df, n_matched = checkpoint_and_count(
            self.version(token).with_internal_ids(requests_df)
        )
        self._change(
            create_small_df(self.spark, [], schemas.CATALOG_ROWS),
            0,
            matched_df if n_matched else None,
            token,
        )
        return self.deletions.append(
            changes.resolve_deletes(requests_df, matched_df), token
        )

    def replay(
        self, incoming_df: DataFrame, deletes_df: DataFrame, token: str = ""
    ) -> None:
        """Apply interleaved inserts and deletes (internal_id, after_seq) in sequence order, as a single commit."""
        self._replay(
            incoming_df,
            deletes_df,
            self._involved(incoming_df, deletes_df, token),
            token,
        )

    def serve(
        self, incoming_df: DataFrame, requests_df: DataFrame, token: str = ""
    ) -> DataFrame:
        """Apply interleaved inserts and `schemas.CATALOG_REQUESTS` in sequence order, as a single commit.

        Store and return the record that each lookup or delete matched at its point in the sequence.
        """
        existing_df = self._involved(incoming_df, requests_df, token)
        inserted_df = self._replay(
            incoming_df,
            catalog_requests.filter_delete_requests(requests_df),
            existing_df,
            token,
        )
        return self.answers.append(
            lambda: catalog_requests.answers(requests_df, existing_df, inserted_df),
            token,
        )

    def _involved(
        self, incoming_df: DataFrame, requests_df: DataFrame, token: str
    ) -> DataFrame:
        return checkpoint(
            self.version(token).with_either_id(
                incoming_df.unionByName(requests_df, allowMissingColumns=True)
            )
        )

    def _replay(
        self,
        incoming_df: DataFrame,
        deletes_df: DataFrame,
        existing_df: DataFrame,
        token: str,
    ) -> DataFrame:
        """Commit the inserts and deletes, and return all inserted records, including those subsequently deleted."""
        resolved_df, _ = run_concurrently(
            self.spark,
            lambda: changes.replay_changes(incoming_df, deletes_df, existing_df),
            lambda: self._quarantine(incoming_df, token),
        )
        outcomes_df, counts = changes.assign_new_ids(
            resolved_df, "seq", self.last_id(token)
        )
        inserted_df = self._accepted(incoming_df, outcomes_df, token)
        removed_df = checkpoint(changes.deleted(existing_df, deletes_df))
        self._change(
            inserted_df.filter("held_until IS NULL"),
            counts["inserted"],
            removed_df,
            token,
        )
        self.receipts.append(outcomes_df, token)
        return inserted_df

    def _quarantine(self, incoming_df: DataFrame, token: str) -> None:
        self.invalid_records.append(
            changes.validate_records(incoming_df)
            .filter("NOT is_valid")
            .drop("is_valid"),
            token,
        )

    def _strict_checks(self, incoming_df: DataFrame) -> DataFrame:
        return checkpoint(
            changes.check_strict_insert(
                incoming_df, checkpoint(self.version().key_holders(incoming_df))
            )
        )

    def _insert_checked(
        self, incoming_df: DataFrame, checks_df: DataFrame
    ) -> DataFrame:
        violations_df = checks_df.filter("NOT is_clear").select(
            "seq", "is_valid", "internal_id_holder", "source_id_holder"
        )
        if not violations_df.isEmpty():
            raise InsertRejectedError(violations_df)
        resolved_df = checks_df.selectExpr(
            "*",
            "'inserted' outcome",
            "false held_by_catalog",
            "bigint(NULL) held_until",
        )
        outcomes_df, counts = changes.assign_new_ids(resolved_df, "seq", self.last_id())
        self._change(self._accepted(incoming_df, outcomes_df), counts["inserted"])
        return self.receipts.append(outcomes_df).select("seq", "id")

    def _change(
        self,
        added_df: DataFrame,
        n_new_ids: int,
        removed_df: DataFrame | None = None,
        token: str = "",
    ) -> None:
        """Commit the added and removed rows, and advance the id high-water mark by `n_new_ids`."""
        if token and self.versions.has(token):
            return
        version = self.version()
        if n_new_ids or removed_df is not None:
            version = version.changed(added_df, n_new_ids, removed_df)
        self._commit(version, self.last_id() + n_new_ids, token)

    def _commit(self, version: CatalogVersion, last_id: int, token: str = "") -> None:
        self.versions.replace(
            create_small_df(self.spark, version.folders(), VERSION_SCHEMA).coalesce(1),
            token,
            last_id,
        )
        self._opened = {self.versions.commits()[-1]: version}

    def _last_commit(self, before: str) -> Commit | None:
        if not self.versions.exists():
            self._import()
        return next(reversed(self.versions.commits(before)), None)

    def _import(self) -> None:
        """Create the first version from a plain records table at this path if one exists, otherwise from `initial`."""
        plain_table = Table(self.spark, f"{self.path}/records", schemas.CATALOG)
        records_df = plain_table.read() if plain_table.exists() else self.initial
        if records_df is not None:
            n_records, *max_ids = records_df.agg(F.count("*"), F.max("id")).first()
            last_id = max(
                filter(
                    None, [*max_ids, *(commit.mark for commit in plain_table.commits())]
                ),
                default=0,
            )
            empty_version = CatalogVersion.of(self.spark, self.path, self.sizing, [])
            self._commit(
                empty_version.changed(
                    changes.to_catalog_rows(records_df, self._salt()), n_records
                ),
                last_id,
            )

    def _accepted(
        self, incoming_df: DataFrame, outcomes_df: DataFrame, token: str = ""
    ) -> DataFrame:
        assigned_ids_df = outcomes_df.filter("id IS NOT NULL").select(
            "seq", "id", "held_until"
        )
        return checkpoint(
            changes.to_catalog_rows(
                incoming_df.join(assigned_ids_df, "seq"),
                self._salt(token),
                "held_until",
            )
        )

    def _salt(self, token: str = "") -> str:
        """Return the salt for a write's new UUIDs, which keeps them stable across tables, retries and resumed runs."""
        return f"{self.path} {token or uuid.uuid4()}"
