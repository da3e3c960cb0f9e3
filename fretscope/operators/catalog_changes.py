"""Compute the effect of inserts and deletes on the catalog. `plans.catalog` commits the results."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.functions.identity import deterministic_uuid
from fretscope.functions.rules import record_violations
from fretscope.operators import unique_keys
from fretscope.operators.catalog import SOURCE_KEY
from fretscope.operators.components import MAX_ROWS_PER_TASK
from fretscope.operators.joins import prefilter_by_keys, skew_safe_join
from fretscope.operators.ordering import (
    number_rows_of_kind,
    with_running_minima,
    with_range_slice,
)
from fretscope.scratch import checkpoint

_UNIQUE_KEYS = {"internal_id": ("internal_id",), "source_id": SOURCE_KEY}
_KEY_COLUMNS = ("internal_id", *SOURCE_KEY)


def validate_records(records: DataFrame) -> DataFrame:
    """Add `violations` (the columns that fail validation) and `is_valid` to each record."""
    return records.withColumn("violations", record_violations()).withColumn(
        "is_valid", F.size("violations") == 0
    )


def _prepare_candidates(records: DataFrame) -> DataFrame:
    """Validate the records and select the columns needed for conflict resolution."""
    return validate_records(records).selectExpr(
        "seq",
        "batch_id",
        "is_valid",
        "lower(internal_id) AS internal_id",
        *SOURCE_KEY,
        "bigint(NULL) AS held_until",
    )


def _with_conflicting_ids(
    candidates: DataFrame, catalog: DataFrame, agg_expr: str
) -> DataFrame:
    """Add `internal_id_holder` and `source_id_holder`: `agg_expr` over the catalog rows matching each unique key."""
    joined = candidates
    for key_name, key_cols in _UNIQUE_KEYS.items():
        matches = (
            prefilter_by_keys(catalog, candidates, key_cols)
            .groupBy(*key_cols)
            .agg(F.expr(f"{agg_expr} AS {key_name}_holder"))
        )
        joined = skew_safe_join(joined, matches, key_cols, keys_from=candidates)
    return joined


def check_strict_insert(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check each record independently, returning the ids of conflicting catalog rows and an `accepted` flag.

    `is_clear` is true if the record is accepted and also shares no unique key with another valid input record.
    """
    candidates = checkpoint(_prepare_candidates(records))
    conflicts = unique_keys.find_key_conflicts(candidates.filter("is_valid")).select(
        "seq", F.lit(True).alias("has_rival")
    )
    accepted_expr = (
        "is_valid AND internal_id_holder IS NULL AND source_id_holder IS NULL"
    )
    checked = _with_conflicting_ids(candidates, catalog, "min(id)").join(
        conflicts, "seq", "left"
    )
    return checked.selectExpr(
        "seq",
        "batch_id",
        "internal_id AS given_internal_id",
        "is_valid",
        "internal_id_holder",
        "source_id_holder",
        f"{accepted_expr} AS accepted",
        f"{accepted_expr} AND has_rival IS NULL AS is_clear",
    )


def resolve_inserts(
    records: DataFrame, catalog: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Resolve inserts in `seq` order, giving each an `outcome`: invalid, skipped (duplicate key) or inserted."""
    candidates = _with_conflicting_ids(_prepare_candidates(records), catalog, "min(id)")
    has_catalog_conflict = F.coalesce(
        "internal_id_holder", "source_id_holder"
    ).isNotNull()
    return _resolve_outcomes(candidates, has_catalog_conflict, max_task_rows)


def replay_changes(
    records: DataFrame,
    deletes: DataFrame,
    catalog: DataFrame,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Like `resolve_inserts`, with interleaved deletes (internal_id, after_seq) that release both keys of a row.

    The delete that would remove a record is known before its insert is resolved: it is the next delete for the same
    internal_id. Its after_seq becomes `held_until`, which is null for records that are never deleted.
    """
    deletes = (
        deletes.selectExpr("lower(internal_id) AS internal_id", "after_seq")
        .dropna()
        .distinct()
    )
    candidates = _prepare_candidates(records).drop("held_until")
    first_delete = deletes.groupBy("internal_id").agg(
        F.min("after_seq").alias("held_until")
    )
    existing = catalog.select(*_KEY_COLUMNS).join(first_delete, "internal_id", "left")
    with_expiry = _with_conflicting_ids(
        candidates, existing, f"max(coalesce(held_until, {unique_keys.MAX_SEQ}))"
    )
    with_expiry = with_expiry.join(
        _join_next_delete(candidates, deletes), "seq", "left"
    )
    has_catalog_conflict = F.expr(
        "coalesce(seq <= greatest(internal_id_holder, source_id_holder), false)"
    )
    return _resolve_outcomes(with_expiry, has_catalog_conflict, max_task_rows)


def _join_next_delete(candidates: DataFrame, deletes: DataFrame) -> DataFrame:
    """As-of join each candidate to its next delete, using a running minimum to avoid many-to-many row explosion."""
    matched = skew_safe_join(
        candidates,
        deletes.select("internal_id").distinct(),
        ["internal_id"],
        "left_semi",
    )
    timeline = matched.selectExpr(
        "internal_id", "seq", "bigint(NULL) AS after_seq"
    ).union(deletes.selectExpr("internal_id", "after_seq AS seq", "after_seq"))
    latest_first = [F.desc("seq")]
    sliced = with_range_slice(timeline, ["internal_id", *latest_first])
    with_next_delete = with_running_minima(
        sliced, ["internal_id"], latest_first, held_until="after_seq"
    )
    return with_next_delete.filter("after_seq IS NULL").select("seq", "held_until")


def _resolve_outcomes(
    candidates: DataFrame, has_catalog_conflict: Column, max_task_rows: int
) -> DataFrame:
    flagged = candidates.withColumn(
        "held_by_catalog", F.col("is_valid") & has_catalog_conflict
    )
    candidates = checkpoint(flagged.drop("internal_id_holder", "source_id_holder"))
    eligible = candidates.filter("is_valid AND NOT held_by_catalog")
    rejected = unique_keys.refused(eligible, max_task_rows).withColumn(
        "refused", F.lit(True)
    )
    return candidates.join(rejected, "seq", "left").selectExpr(
        "seq",
        "batch_id",
        "internal_id AS given_internal_id",
        "held_by_catalog",
        "held_until",
        """CASE WHEN NOT is_valid THEN 'invalid'
                WHEN held_by_catalog OR refused THEN 'skipped'
                ELSE 'inserted' END AS outcome""",
    )


def assign_new_ids(
    outcomes: DataFrame, order_col: str, last_id: int
) -> tuple[DataFrame, Counter]:
    """Assign inserted rows a consecutive `id` after `last_id`, ordered by `order_col`, and count each outcome."""
    return number_rows_of_kind(
        outcomes, [order_col], "id", last_id, F.col("outcome"), "inserted"
    )


def to_catalog_rows(records: DataFrame, salt: str, *extra_cols: str) -> DataFrame:
    """Conform records to `schemas.CATALOG_ROWS`, filling a null internal_id with a UUID derived from `salt` and `id`."""
    missing_fields = [
        field for field in schemas.CATALOG_ROWS if field.name not in records.columns
    ]
    conformed = records.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    internal_id = F.coalesce(
        F.lower("internal_id"), deterministic_uuid(F.lit(salt), "id")
    )
    with_ids = conformed.withColumns(
        {"id_was_given": F.col("internal_id").isNotNull(), "internal_id": internal_id}
    )
    return with_ids.select(*schemas.CATALOG_ROWS.names, *extra_cols)


def batch_statistics(outcomes: DataFrame) -> DataFrame:
    """Count the inserted, skipped and invalid records in each batch."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("inserted", "skipped", "invalid")
    ]
    return outcomes.groupBy("batch_id").agg(
        F.count("*").alias("offered"),
        *counts,
        F.count_if("held_by_catalog").alias("skipped_by_catalog"),
    )


def find_conflict_groups(
    records: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Group valid records transitively linked by either unique key. Each group is identified by its lowest seq."""
    candidates = checkpoint(_prepare_candidates(records)).filter("is_valid")
    conflicts = checkpoint(unique_keys.find_key_conflicts(candidates))
    members = unique_keys.with_component(conflicts, max_task_rows).select(
        "seq", "component"
    )
    groups = members.groupBy("component").agg(
        F.min("seq").alias("group_seq"), F.count("*").alias("group_size")
    )
    grouped = candidates.select("seq").join(
        skew_safe_join(members, groups, ["component"], "inner"), "seq", "left"
    )
    return grouped.selectExpr(
        "seq",
        "coalesce(group_seq, seq) AS group_seq",
        "coalesce(group_size, 1) AS group_size",
    )


def resolve_deletes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `deleted` and the deleted record's `id` to each request. Only the first request per internal_id succeeds."""
    normalized = requests.select(
        "request_id", F.lower("internal_id").alias("internal_id")
    )
    first_requests = normalized.groupBy("internal_id").agg(
        F.min("request_id").alias("request_id")
    )
    matched = first_requests.join(
        prefilter_by_keys(catalog, normalized, ["internal_id"]), "internal_id"
    )
    deleted_ids = matched.groupBy("request_id").agg(F.min("id").alias("id"))
    return normalized.join(deleted_ids, "request_id", "left").withColumn(
        "deleted", F.col("id").isNotNull()
    )


def deleted(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the catalog records whose internal_id matches a delete request."""
    requested_ids = requests.select(
        F.lower("internal_id").alias("internal_id")
    ).distinct()
    return catalog.join(requested_ids, "internal_id", "left_semi")
