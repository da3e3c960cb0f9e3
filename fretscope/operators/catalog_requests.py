"""Resolve point-in-time lookups and deletes that are interleaved with catalog inserts.

Requests are ordered by (after_seq, request_id). A record is visible from its seq up to and including the delete that
removes it. Once the inserts are resolved, all validity intervals are known, so requests can be evaluated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope import schemas
from fretscope.operators.joins import skew_safe_join
from fretscope.operators.ordering import with_running_minima, with_range_slice
from fretscope.operators.unique_keys import MAX_SEQ
from fretscope.scratch import checkpoint

BY_INTERNAL_ID = "get_by_internal_id"
BY_SOURCE_ID = "get_by_source_id"
DELETE = "delete"


def filter_delete_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("request_kind") == DELETE)


def answers(requests: DataFrame, existing: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each request's id and kind, a `found` flag and the matching record. The lowest id wins if several match.

    `existing` holds the stored records that the requests may refer to. `inserted` holds the new ones, with `held_until`
    from `catalog_changes.replay_changes`. A request with an unknown kind or a null argument matches nothing.
    """
    records = checkpoint(
        _build_validity_intervals(existing, inserted, filter_delete_requests(requests))
    )
    kind, (internal_key, source_key) = F.col("request_kind"), _keys()
    key = F.when(kind.isin(BY_INTERNAL_ID, DELETE), internal_key).when(
        kind == BY_SOURCE_ID, source_key
    )
    keyed_requests = requests.select(
        key.alias("key"), "after_seq", "request_id", "request_kind"
    )
    matches = _match_requests_as_of(keyed_requests.filter("key IS NOT NULL"), records)
    matches = checkpoint(
        matches.union(
            keyed_requests.filter("key IS NULL").select(
                "request_id", "request_kind", F.lit(None)
            )
        )
    )
    return skew_safe_join(
        matches, records.select(*schemas.CATALOG_ROWS.names), ["id"]
    ).select(
        "request_id",
        "request_kind",
        F.col("id").isNotNull().alias("found"),
        "seq",
        *schemas.CATALOG.names
    )


def _keys() -> tuple[Column, Column]:
    """Encode the two unique keys as collision-free strings. A key is null if any of its parts is null."""
    return F.concat(F.lit(":"), F.lower("internal_id")), F.concat(
        F.length("source"), F.lit(":"), "source", "source_id"
    )


def _build_validity_intervals(
    existing: DataFrame, inserted: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return all records with their interval start (`since`) and, if deleted, its end (`held_until`, `deleted_by`)."""
    delete_points = deletes.groupBy(
        F.lower("internal_id").alias("internal_id"),
        F.col("after_seq").alias("held_until"),
    ).agg(F.min("request_id").alias("deleted_by"))
    first_delete = delete_points.groupBy("internal_id").agg(
        F.min("held_until").alias("held_until")
    )
    columns = [*schemas.CATALOG_ROWS.names, "held_until"]
    existing_intervals = existing.join(first_delete, "internal_id", "left").select(
        *columns, F.lit(-MAX_SEQ - 1).alias("since")
    )
    return existing_intervals.union(inserted.select(*columns, "seq")).join(
        delete_points, ["internal_id", "held_until"], "left"
    )


def _match_requests_as_of(requests: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join requests to records, returning (request_id, request_kind, id) without row explosion on hot keys.

    In reverse chronological order, a running minimum gives the key's first record that has not been deleted yet. Ids
    increase with seq, so if that record has not been inserted at the time of the request, neither has any other.
    """
    interval_ends = records.select(
        F.explode(F.array_compact(F.array(*_keys()))).alias("key"),
        F.coalesce("held_until", F.lit(MAX_SEQ)).alias("after_seq"),
        F.coalesce("deleted_by", F.lit(MAX_SEQ)).alias("request_id"),
        F.struct("id", "since").alias("ending"),
    )
    latest_first = [F.desc("after_seq"), F.desc("request_id")]
    timeline = with_range_slice(
        requests.unionByName(interval_ends, allowMissingColumns=True),
        ["key", *latest_first],
    )
    matches = with_running_minima(
        timeline, ["key"], latest_first, holder="ending"
    ).filter("ending IS NULL")
    return matches.selectExpr(
        "request_id",
        "request_kind",
        "if(holder.since <= after_seq, holder.id, NULL) AS id",
    )
