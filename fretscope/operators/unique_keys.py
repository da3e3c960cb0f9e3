"""Enforcement of two unique key constraints with sequential insert semantics.

A record is rejected if an earlier accepted record still holds its internal_id or its (source, source_id). Rejected
records hold no keys, so one decision can depend on a chain of others, and deduplicating by one key and then by the
other gives incorrect results.

Records are ordered by a unique `seq`. `held_until` is the last seq at which a record would still hold its keys,
or null if it is never deleted.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.operators.components import MAX_ROWS_PER_TASK, connected_components
from fretscope.operators.joins import skew_safe_join
from fretscope.operators.ordering import number_in_order
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.shipping import ship_package

MAX_SEQ = 2**63 - 1

_CLAIM_COLUMNS = ["seq", "held_until", "a", "b"]

# Parallel passes continue while each leaves at most this fraction of its input unresolved.
_PROGRESS_RATIO = 0.8
# They also stop once the unresolved records fit in this fraction of one task's row limit.
_SMALL_FRACTION = 0.01


def find_key_conflicts(records: DataFrame) -> DataFrame:
    """Return the records that share a key with another record, as (seq, held_until, a, b).

    `a` and `b` are surrogates for the two keys: the lowest seq with that key, or null if the key is not shared.
    Later steps therefore process only a few integer columns for a small subset of the records.
    """
    claims_df = records.selectExpr(
        "seq",
        f"coalesce(held_until, {MAX_SEQ}) AS held_until",
        "posexplode(array(internal_id, concat(source, '/', source_id))) AS (side, key)",
    ).filter("key IS NOT NULL")
    duplicate_keys_df = (
        claims_df.groupBy("side", "key")
        .agg(F.min("seq").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        skew_safe_join(claims_df, duplicate_keys_df, ["side", "key"], "inner")
        .groupBy("seq", "held_until")
        .agg(
            F.expr("min(leader) FILTER (WHERE side = 0) AS a"),
            F.expr("min(leader) FILTER (WHERE side = 1) AS b"),
        )
    )


def with_component(
    claims_df: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add `component`, the connected component ID shared by records that conflict directly or transitively."""
    components_df = connected_components(claims_df.select("a", "b"), max_rows_per_task)
    joined_df = skew_safe_join(
        claims_df.withColumn("vertex", F.coalesce("a", "b")), components_df, ["vertex"]
    )
    return checkpoint(
        joined_df.select(
            *claims_df.columns, F.coalesce("component", "vertex").alias("component")
        )
    )


def refused(
    records: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the `seq` of every record rejected because an earlier record holds one of its keys.

    Parallel passes resolve hot keys and most other conflicts (Blelloch, Fineman and Shun, SPAA 2012). The remaining
    dependency chains are resolved sequentially, at most `max_rows_per_task` records of a chain at a time.
    """
    ship_package(records.sparkSession.sparkContext)
    claims_df, n_unresolved = checkpoint_and_count(find_key_conflicts(records))
    result_dfs = []
    is_progressing = True
    while is_progressing and n_unresolved > _SMALL_FRACTION * max_rows_per_task:
        marked_df, n_remaining = checkpoint_and_count(
            _mark_accepted(claims_df, _find_unblocked_claims(claims_df)),
            F.col("accepted").isNull(),
        )
        result_dfs.append(marked_df)
        is_progressing = n_remaining <= _PROGRESS_RATIO * n_unresolved
        claims_df = marked_df.filter("accepted IS NULL").select(*_CLAIM_COLUMNS)
        n_unresolved = n_remaining
    if n_unresolved <= max_rows_per_task:
        result_dfs.append(
            _resolve_sequentially(
                claims_df.repartition(1).withColumn("component", F.lit(0))
            )
        )
    else:
        result_dfs.extend(_resolve_by_component(claims_df, max_rows_per_task))
    return reduce(
        DataFrame.union, [df.filter("NOT accepted").select("seq") for df in result_dfs]
    )


def _find_unblocked_claims(claims_df: DataFrame) -> DataFrame:
    """Return the unresolved records that have the lowest seq for each of their keys and so can be accepted."""
    per_key_df = claims_df.selectExpr(
        "struct(seq, held_until, a, b) AS claim",
        "posexplode(array(a, b)) AS (side, key)",
    ).filter("key IS NOT NULL")
    earliest_df = per_key_df.groupBy("side", "key").agg(F.min("claim").alias("claim"))
    return (
        earliest_df.select("claim.*")
        .groupBy(*_CLAIM_COLUMNS)
        .count()
        .filter("count = 2 OR a IS NULL OR b IS NULL")
    )


def _mark_accepted(claims_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Add `accepted`: true for records in `accepted_df`, false for later records they block, otherwise null."""
    joined_df = claims_df
    for key_col in ("a", "b"):
        key_holders_df = accepted_df.groupBy(key_col).agg(
            F.max("seq").alias(f"{key_col}_by"),
            F.max("held_until").alias(f"{key_col}_until"),
        )
        joined_df = skew_safe_join(
            joined_df, key_holders_df, [key_col], keys_from=claims_df
        )
    accepted_expr = "CASE WHEN seq IN (a_by, b_by) THEN true WHEN seq <= greatest(a_until, b_until) THEN false END"
    return joined_df.select(*claims_df.columns, F.expr(accepted_expr).alias("accepted"))


def _resolve_by_component(
    claims_df: DataFrame, max_rows_per_task: int
) -> Iterator[DataFrame]:
    """Resolve connected components in parallel, processing those too large for one task in sequential blocks.

    Only accepted keys that occur again are carried over to later blocks, so the number of rows written stays linear.
    """
    component_claims_df = with_component(claims_df, max_rows_per_task)
    large_components_df = (
        component_claims_df.groupBy("component")
        .count()
        .filter(F.col("count") > max_rows_per_task)
    )
    yield checkpoint(
        _resolve_sequentially(
            skew_safe_join(
                component_claims_df, large_components_df, ["component"], "left_anti"
            ).repartition("component")
        )
    )

    pending_df = skew_safe_join(
        component_claims_df, large_components_df, ["component"], "left_semi"
    )
    pending_df, n_pending = checkpoint_and_count(
        number_in_order(pending_df, ["seq"], "position")
    )
    if not n_pending:
        return
    last_positions_df = (
        _explode_keys(pending_df, "position")
        .groupBy("a", "b")
        .agg(F.max("position").alias("position"))
    )
    last_positions_df = checkpoint(last_positions_df.orderBy("position"))
    held_keys_df = pending_df.select(*_CLAIM_COLUMNS).limit(0)
    for start in range(0, n_pending, max_rows_per_task):
        in_block = F.col("position").between(start + 1, start + max_rows_per_task)
        marked_df = checkpoint(
            _mark_accepted(pending_df.filter(in_block), held_keys_df)
        )
        resolved_df = checkpoint(
            _resolve_sequentially(
                marked_df.filter("accepted IS NULL").repartition("component")
            )
        )
        yield from (marked_df, resolved_df)
        held_keys_df = held_keys_df.union(
            _explode_keys(resolved_df.filter("accepted"), "seq", "held_until")
        )
        evicted_keys_df = last_positions_df.filter(in_block).selectExpr(
            "a AS last_a", "b AS last_b"
        )
        held_keys_df = checkpoint(
            held_keys_df.join(
                evicted_keys_df, F.expr("a <=> last_a AND b <=> last_b"), "left_anti"
            )
        )


def _explode_keys(claims_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null key of each claim, with the other key set to null."""
    keys_expr = (
        "inline(array(struct(a, bigint(NULL) AS b), struct(bigint(NULL) AS a, b)))"
    )
    return claims_df.selectExpr(*columns, keys_expr).filter(
        "coalesce(a, b) IS NOT NULL"
    )


def _resolve_sequentially(claims_df: DataFrame) -> DataFrame:
    """Accept or reject records in seq order.

    All unresolved records of a component up to a given seq must be in the same partition.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component, held_until_by_key = None, {}
        for batch in batches:
            accepted = []
            for component, seq, held_until, *key_ids in zip(
                *batch.to_pydict().values()
            ):
                if component != current_component:
                    current_component, held_until_by_key = component, {}
                keys = [key for key in enumerate(key_ids) if key[1] is not None]
                accepted.append(
                    all(
                        key not in held_until_by_key or held_until_by_key[key] < seq
                        for key in keys
                    )
                )
                if accepted[-1]:
                    held_until_by_key.update(dict.fromkeys(keys, held_until))
            yield batch.append_column("accepted", pa.array(accepted, pa.bool_()))

    sorted_df = claims_df.select(
        F.col("component").cast("long"), *_CLAIM_COLUMNS
    ).sortWithinPartitions("component", "seq")
    return sorted_df.mapInArrow(
        resolve_partition,
        "component long, seq long, held_until long, a long, b long, accepted boolean",
    )
