"""Row numbering, running aggregates and top-N per key, without the single-task bottleneck of a plain window."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretscope.scratch import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def number_in_order(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at `after` + 1. `order` must not have ties."""
    return number_rows_of_kind(rows, order, name, after, F.lit("row"), "row")[0]


def number_rows_of_kind(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    after: int,
    kind: Column,
    target_kind: str,
) -> tuple[DataFrame, Counter]:
    """Apply `number_in_order` to rows whose `kind` is `target_kind` (others get null), and count the rows per kind.

    Each range partition is numbered independently and then offset by the sizes of the preceding partitions.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(
        kind != target_kind, *order
    )
    indexed = checkpoint(partitioned.withColumn(name, F.monotonically_increasing_id()))
    partition_id_sql = f"int(shiftright({name}, {_ROW_OFFSET_BITS}))"
    kind_counts = Counter()
    partition_sizes = Counter()
    for number, row_kind, count in (
        indexed.groupBy(F.expr(partition_id_sql), kind).count().collect()
    ):
        kind_counts[row_kind] += count
        partition_sizes[number] += count * (row_kind == target_kind)
    sizes = (partition_sizes[i] for i in range(max(partition_sizes, default=0)))
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(sizes, initial=after + 1)
    )
    number = F.expr(
        f"array({offsets_sql})[{partition_id_sql}] + {name} % {2**_ROW_OFFSET_BITS}"
    )
    return indexed.withColumn(name, F.when(kind == target_kind, number)), kind_counts


def with_range_slice(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range partition by `order` into roughly equal parts and add `slice`, the partition id, which follows `order`."""
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_running_sums(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: str
) -> DataFrame:
    """For each `name=column`, add the column's running sum per key, including rows tied with the current row."""
    return _with_running_aggregate(
        sliced,
        keys,
        order,
        sums,
        F.sum,
        lambda prefix, local: F.coalesce(prefix + local, local),
    )


def with_running_minima(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **minima: str
) -> DataFrame:
    """For each `name=column`, add the column's running minimum per key, including rows tied with the current row."""
    return _with_running_aggregate(sliced, keys, order, minima, F.min, F.least)


def _with_running_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    outputs: dict[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in two levels: within each `slice` of a key, and over its preceding slices' totals.

    A task therefore processes one slice of a key's rows or one row per slice, never all the rows of a hot key. Keys
    must not be null.
    """
    slice_keys = [*keys, "slice"]
    totals = sliced.groupBy(*slice_keys).agg(
        *[aggregate(column).alias(name) for name, column in outputs.items()]
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = totals.select(
        *slice_keys,
        *[aggregate(name).over(prefix_window).alias(name) for name in outputs],
    )
    prefix_totals = prefix_totals.dropna(how="all", subset=list(outputs))
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    combined = {
        name: combine(F.col(name), aggregate(column).over(slice_window))
        for name, column in outputs.items()
    }
    return (
        sliced.join(prefix_totals, slice_keys, "left")
        .withColumns(combined)
        .drop("slice")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order`."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows for each key, with their row number in column `name`.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(f"{name} <= {n}")
