"""Join helpers for skewed keys and for inputs of very different sizes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.operators.shaping import (
    estimate_size_bytes,
    is_auto_broadcastable,
    merge_group,
)
from fretscope.scratch import checkpoint_and_count
from fretscope.session import get_parallelism

# Broadcast limits for 8-byte key hashes and for narrow rows, respectively.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 100_000

# Below this size, shuffling a table is cheaper than prefiltering it.
MIN_BYTES_TO_NARROW = 64 * 1024 * 1024

# A top-k sketch of this size detects every key that accounts for at least 0.1% of the rows.
_TRACKED_KEYS = 4096

# Use more salts than tasks, so that a hot key's salt buckets spread evenly when hash partitioned.
_SALTS_PER_TASK = 4


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join distinct rows with possibly skewed keys to a lookup table with one row per key.

    A top-k sketch detects hot keys, which have more rows than the average task. Their rows are salted across many
    tasks, and only the matching lookup rows are replicated. Adaptive query execution alone isn't enough: it detects
    skew by compressed size, which is small for a repeated key, and it can't split a join whose other side was just
    grouped by the join key.

    `keys_from` is an optional DataFrame for skew detection that has the same keys as `rows` and is cheaper to scan.
    """
    if is_auto_broadcastable(lookup):
        return rows.join(lookup, list(keys), how)
    digest = _key_hash(rows, keys)
    num_salts = _salts_per_key(rows if keys_from is None else keys_from, digest)
    if num_salts is None:
        return rows.join(lookup, list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(_row_hash(rows), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark can't hash maps or variants, so columns containing them are cast to string."""
    is_unhashable = re.compile(r"\b(map<|variant\b)").search
    return F.hash(
        *[
            F.col(name).cast("string") if is_unhashable(dtype) else name
            for name, dtype in rows.dtypes
        ]
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so that the hash matches on both sides of a join."""
    schema = rows.schema.toNullable()
    return F.xxhash64(*[F.col(key).cast(schema[key].dataType) for key in keys])


def _salts_per_key(rows: DataFrame, digest: Column) -> Column | None:
    """Return each key's salt count: 1, or a power of two that grows with its row share. None if no key is hot."""
    num_tasks = get_parallelism(rows.sparkSession)
    sketch = F.expr(f"approx_top_k_accumulate(digest, {_TRACKED_KEYS}) AS sketch")
    sketches = (
        rows.select(digest.alias("digest"))
        .groupBy(merge_group(rows))
        .agg(sketch, F.count("*").alias("n"))
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), {min(num_tasks, _TRACKED_KEYS)})"
    *_, top_keys, total_rows = sketches.groupBy(F.lit(True)).agg(
        F.expr(top_k_sql), F.sum("n")
    ).first() or ([], 0)
    by_salt_count: dict[int, list[int]] = {}
    for key_digest, count in top_keys:
        if count * num_tasks > total_rows:
            by_salt_count.setdefault(
                2 ** (_SALTS_PER_TASK * num_tasks * count // total_rows).bit_length(),
                [],
            ).append(key_digest)
    if not by_salt_count:
        return None
    return F.coalesce(
        *[
            F.when(digest.isin(digests), num_salts)
            for num_salts, digests in by_salt_count.items()
        ],
        F.lit(1),
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `stored` by the keys in `batch`. Non-matching rows may remain, so an exact join must follow.

    Spark can't broadcast the preserved side of an outer or anti join, so even a small batch would shuffle the whole
    stored table. If the batch's row count is small enough, a broadcast semi join on its key hashes filters the scan.
    """
    if (
        estimate_size_bytes(stored) < MIN_BYTES_TO_NARROW
        or batch.count() > MAX_BROADCAST_KEYS
    ):
        return stored
    digest = _key_hash(stored, keys)
    digests = F.broadcast(batch.select(digest.alias("_digest")).distinct())
    return stored.join(digests, digest == F.col("_digest"), "left_semi")


def not_in(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join `rows`, which must have unique keys, against `stored`. Keys containing a null never match."""
    return rows.join(
        prefilter_by_keys(stored.select(*keys), rows, keys), list(keys), "left_anti"
    ).select(*rows.columns)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    checkpointed, count = checkpoint_and_count(rows)
    return F.broadcast(checkpointed) if count <= max_rows else checkpointed
