"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Reduce each document to its shared shingles. Documents that are then identical, such as exact duplicates, form one
   equivalence class.
2. Sort the classes by minimum shingle to co-locate similar ones, and split them into size-bounded shards.
3. Search each class against its own shard, and probe similar shards with a few classes from each shard. This alone
   connects most of a near-duplicate cluster.
4. Each class probes every shard in which a larger component contains one of its rarest shingles. This finds every
   link between components without probing between members of the same component.

Each shard answers these T-occurrence queries with DivideSkip and emits only enough links to span the components.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fretscope.llm.arrays import from_list_array, search_sorted, lengths_to_offsets
from fretscope.llm.divide_skip import InvertedIndex
from fretscope.llm.shingle_sets import find_shared_shingles
from fretscope.llm.worker_memory import get_stage_cache
from fretscope.operators.components import connected_components
from fretscope.operators.joins import skew_safe_join
from fretscope.scratch import checkpoint
from fretscope.shipping import ship_package

_REQUESTER_TYPE = pa.struct(dict.fromkeys(["class_id", "rank", "max_size"], pa.int64()))
_PROBE_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "source": pa.int64(), "askers": pa.list_(_REQUESTER_TYPE)}
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"class_id": pa.int64(), "n_links": pa.int64(), "neighbours": pa.list_(pa.int64())}
)
_RESULTS_PER_BATCH = 10_000

# Number of smallest shingles in each class's sketch, and the approximate size of a probe group in full shards.
_SKETCH_SHINGLES = 8
_SHARDS_PER_PROBE_GROUP = 2


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    bucket_bytes: int = 4 << 20,
    shard_shingles: int = 250_000,
    shard_classes: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id) for every document.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingles are its distinct sequences of
    `shingle_words` words; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two documents are
    linked if their intersection is at least `percent` of their union (inclusive). `component_id` is the minimum doc_id
    in the connected component. `count_links` adds `n_links`, the number of directly linked documents. This requires
    finding every link, so the cost is quadratic in the number of distinct members of a near-duplicate cluster.

    Null or blank text has no shingles and no links. Rows are deduplicated by doc_id, keeping the lexicographically
    greatest text. Rows with a null doc_id cannot be referenced by a link and are dropped. Other columns are ignored,
    texts are never truncated, and empty input gives empty output.

    The remaining parameters limit task memory and do not affect the result. A task holds the postings for about
    `bucket_bytes` of text, or a shard of at most `shard_classes` classes and about `shard_shingles` shingles.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must lie in 1..100"
        )
    spark = docs.sparkSession
    ship_package(spark.sparkContext)
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // bucket_bytes
    )
    members = checkpoint(
        find_shared_shingles(
            deduplicate_by_doc_id(docs), shingle_words, percent, n_buckets
        )
    )
    classes = checkpoint(
        _assign_shards(
            _build_equivalence_classes(members), shard_shingles, shard_classes
        )
    )
    sketch_probes = _plan_sketch_probes(classes).where(F.lit(not count_links))
    matches = checkpoint(
        _search_shards(
            classes.withColumn("team", F.lit(0)),
            classes,
            sketch_probes,
            percent,
            from_home=True,
        )
    )
    ranked = (
        classes.withColumn("rank", F.col("shard"))
        if count_links
        else _with_component_rank(classes, matches)
    )
    build_side, probes = _salt_shards(
        classes,
        checkpoint(_plan_cross_shard_probes(ranked, percent)),
        _SHARDS_PER_PROBE_GROUP * shard_classes,
    )
    matches = matches.union(
        checkpoint(
            _search_shards(build_side, classes, probes, percent, from_home=False)
        )
    )
    linked_classes = checkpoint(_summarize_linked_classes(classes, matches, percent))

    members = members.drop("shared")
    assignments = skew_safe_join(
        members.where("digest IS NOT NULL"), linked_classes, ["digest"]
    )
    result = assignments.unionByName(
        members.where("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null doc_id. Texts are shuffled only if duplicate ids exist."""
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (
        None,
        1,
    ):
        return docs
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def _build_equivalence_classes(members: DataFrame) -> DataFrame:
    """Group documents by size and shared shingles. A group's members have the same links, so one represents them all."""
    return (
        members.where("digest IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("n_members"),
            F.first("shared", ignorenulls=True).alias("shared"),
        )
    )


def _assign_shards(
    classes: DataFrame, max_shingles: int, max_classes: int
) -> DataFrame:
    """Add a `shard` column that identifies each shard by the id of its first class."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_stage_cache()
        n_shingles, n_classes = 0, max_classes
        for batch in batches:
            shards = []
            for class_id, size in zip(
                batch["class_id"].to_pylist(),
                batch["shared"].value_lengths().to_pylist(),
            ):
                if n_classes == max_classes or n_shingles + size > max_shingles:
                    shard, n_shingles, n_classes = class_id, 0, 0
                n_shingles = n_shingles + size
                n_classes = n_classes + 1
                shards.append(shard)
            yield batch.append_column("shard", pa.array(shards, pa.int64()))

    sort_keys = [F.col("shared")[0], F.col("class_id")]
    schema = "digest binary, n_shingles long, class_id long, n_members long, shared array<long>, shard long"
    return (
        classes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_partition, schema)
    )


def _required_overlap(n_shingles: int, percent: int) -> int:
    """Return a lower bound on the intersection size of a link, given that the union is at least `n_shingles`."""
    return -(-percent * n_shingles // 100)


def _plan_sketch_probes(classes: DataFrame) -> DataFrame:
    """Return probes (class_id, target, team) that chain together shards whose classes share a sketch shingle."""
    sketches = classes.select(
        "shard",
        "class_id",
        F.explode(F.slice("shared", 1, _SKETCH_SHINGLES)).alias("shingle"),
    )
    return (
        sketches.groupBy("shingle", "shard")
        .agg(F.min_by("class_id", F.xxhash64("shingle", "class_id")).alias("class_id"))
        .selectExpr(
            "class_id",
            "lag(shard) OVER (PARTITION BY shingle ORDER BY shard) AS target",
            "0 AS team",
        )
        .where("target IS NOT NULL")
        .distinct()
    )


def _compute_components(matches: DataFrame) -> DataFrame:
    return connected_components(
        matches.select(F.col("class_id").alias("a"), F.explode("neighbours").alias("b"))
    )


def _with_component_rank(classes: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `rank`, a unique id for each class's current component. A component twice as large always ranks higher."""
    assignments = classes.select("class_id").join(
        _compute_components(matches), F.col("class_id") == F.col("vertex"), "left"
    )
    assignments = checkpoint(
        assignments.selectExpr("class_id", "coalesce(component, class_id) AS component")
    )
    rank_expr = (
        "shiftleft(floor(log2(count)), 56) + monotonically_increasing_id() AS rank"
    )
    ranks = checkpoint(
        assignments.groupBy("component").count().selectExpr("component", rank_expr)
    )
    return checkpoint(
        classes.join(
            skew_safe_join(assignments, ranks, ["component"]).drop("component"),
            "class_id",
        )
    )


def _plan_cross_shard_probes(classes: DataFrame, percent: int) -> DataFrame:
    """Return probes (class_id, target) for the other shards that may contain a match with a higher `rank`.

    Uses prefix filtering (Xiao et al., WWW 2008). The m shingles of a class that also occur in higher ranks are sorted
    by ascending shard count. A match that has none of the first i shares at most m - i, which bounds its size. A
    shingle is therefore probed only while a link is still possible, and only in shards where it occurs in a set within
    that bound. All counts and joins are at shard granularity, which keeps frequent shingles cheap.
    """
    shingle_aggs = {
        "n_shards": F.count("*"),
        "lowest": F.min("low"),
        "highest": F.max("high"),
        "smallest": F.min("size"),
    }
    shingle_index = checkpoint(
        classes.select(
            "shard", "rank", "n_shingles", F.explode("shared").alias("shingle")
        )
        .groupBy("shingle", "shard")
        .agg(
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
            F.min("n_shingles").alias("size"),
        )
        .withColumns(
            {
                name: agg.over(Window.partitionBy("shingle"))
                for name, agg in shingle_aggs.items()
            }
        )
        .where("n_shards > 1 AND lowest < highest")
    )
    stat_columns = "shingle", "n_shards", "highest", "smallest"

    def choose_probes(
        key: tuple, local_classes: pa.Table, shingle_stats: pa.Table
    ) -> pa.Table:
        shingle_stats = shingle_stats.sort_by("shingle")
        shingles, n_shards, max_ranks, min_sizes = (
            shingle_stats[name].to_numpy() for name in stat_columns
        )
        requesters: dict[int, list[tuple]] = {}
        for record in _iter_class_records(
            [local_classes] if len(shingle_stats) else []
        ):
            positions, is_found = search_sorted(shingles, record.shared)
            positions = positions[is_found & (max_ranks[positions] > record.rank)]
            overlaps = np.arange(
                len(positions), _required_overlap(record.n_shingles, percent) - 1, -1
            )
            positions = positions[
                np.argsort(n_shards[positions], kind="stable")[: len(overlaps)]
            ]
            max_sizes = overlaps * (100 + percent) // percent - record.n_shingles
            is_probe = min_sizes[positions] <= max_sizes
            for shingle, max_size in zip(
                shingles[positions[is_probe]].tolist(), max_sizes[is_probe].tolist()
            ):
                requesters.setdefault(shingle, []).append(
                    (record.class_id, record.rank, max_size)
                )
        return pa.table(
            [
                list(requesters),
                [key[0].as_py()] * len(requesters),
                list(requesters.values()),
            ],
            schema=_PROBE_SCHEMA,
        )

    stats_by_shard = (
        shingle_index.where("low < highest")
        .select("shard", *stat_columns)
        .groupBy("shard")
    )
    cogrouped = classes.drop("digest").groupBy("shard").cogroup(stats_by_shard)
    probe_class_ids = F.expr(
        "filter(askers, asker -> asker.rank < high AND size <= asker.max_size).class_id"
    )
    return (
        cogrouped.applyInArrow(choose_probes, from_arrow_schema(_PROBE_SCHEMA))
        .join(
            shingle_index.selectExpr("shingle", "shard AS target", "high", "size"),
            "shingle",
        )
        .where(
            "target != source AND high > array_min(askers.rank) AND size <= array_max(askers.max_size)"
        )
        .groupBy("source", "target")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(probe_class_ids))).alias(
                "class_ids"
            )
        )
        .select(F.explode("class_ids").alias("class_id"), "target")
    )


def _salt_shards(
    classes: DataFrame, probes: DataFrame, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each shard's probes into groups (`team`) and replicate its classes per group to avoid skewed tasks."""
    salt_counts = checkpoint(
        probes.groupBy("target").agg(
            F.expr(f"int(ceil(count(*) / {group_size})) AS n_teams")
        )
    )
    build_side = classes.join(
        salt_counts.selectExpr(
            "target AS shard", "explode(sequence(0, n_teams - 1)) AS team"
        ),
        "shard",
    )
    probes_with_counts = skew_safe_join(probes, salt_counts, ["target"], "inner")
    return build_side, probes_with_counts.selectExpr(
        "class_id", "target", "pmod(hash(class_id), n_teams) AS team"
    )


def _search_shards(
    build_side: DataFrame,
    classes: DataFrame,
    probes: DataFrame,
    percent: int,
    from_home: bool,
) -> DataFrame:
    """Stream probes against each shard's index and return (class_id, n_links, neighbours), additive per class."""
    probe_side = classes.drop("shard").join(
        probes.withColumnRenamed("target", "shard"), "class_id"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_stage_cache()
        for _, records in groupby(
            _iter_class_records(batches), attrgetter("shard", "team")
        ):
            for matches in batched(
                _search_shard(records, percent, from_home), _RESULTS_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*matches)), schema=_SEARCH_RESULT_SCHEMA)

    combined = build_side.selectExpr("*", "false AS is_visitor").unionByName(
        probe_side.selectExpr("*", "true AS is_visitor")
    )
    partitioned = combined.drop("digest").repartition("shard", "team")
    ordered = partitioned.sortWithinPartitions(
        "shard", "team", "is_visitor", "class_id"
    )
    return ordered.mapInArrow(
        search_partition, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )


class _EquivalenceClass(NamedTuple):
    shared: np.ndarray
    class_id: int
    n_shingles: int
    n_members: int
    shard: int
    rank: int = 0
    team: int = 0
    is_visitor: bool = False


def _iter_class_records(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[_EquivalenceClass]:
    for batch in batches:
        offsets, shingles = from_list_array(batch["shared"])
        for start, end, fields in zip(
            offsets, offsets[1:], batch.drop_columns("shared").to_pylist()
        ):
            yield _EquivalenceClass(shingles[start:end], **fields)


def _search_shard(
    records: Iterator[_EquivalenceClass], percent: int, from_home: bool
) -> Iterator[tuple[int, int, list[int]]]:
    """Match probes against all local classes. With `from_home`, also match each local class against earlier ones."""
    groups = groupby(records, attrgetter("is_visitor"))
    local_classes = list(next(groups)[1])
    _, probe_classes = next(groups, (True, ()))
    shingle_sets, ids, sizes, n_members, *_ = zip(*local_classes)
    ids = np.array(ids)
    sizes = np.array(sizes)
    n_members = np.array(n_members)
    index = InvertedIndex(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)

    for position, query in chain(
        enumerate(local_classes if from_home else []),
        enumerate(probe_classes, len(ids)),
    ):
        min_overlap = _required_overlap(query.n_shingles, percent)
        candidates, overlaps = index.search(
            query.shared, min_overlap, below=min(position, len(ids))
        )
        matches = candidates[
            100 * overlaps
            >= percent * (query.n_shingles + sizes[candidates] - overlaps)
        ]
        if len(matches):
            n_links[matches] += query.n_members
            matched_roots = np.unique(roots[matches])
            yield query.class_id, int(n_members[matches].sum()), ids[
                matched_roots
            ].tolist()
            roots[np.isin(roots, np.append(matched_roots, position))] = matched_roots[0]
    for position in np.flatnonzero(n_links):
        yield int(ids[position]), int(n_links[position]), []


def _summarize_linked_classes(
    classes: DataFrame, matches: DataFrame, percent: int
) -> DataFrame:
    """Return (digest, component_id, n_links) for classes with at least one link, including links within the class."""
    components = checkpoint(_compute_components(matches))
    component_ids = components.groupBy("component").agg(
        F.min("vertex").alias("component_id")
    )
    assignments = skew_safe_join(components, component_ids, ["component"]).selectExpr(
        "vertex AS class_id", "component_id"
    )

    overlap = F.size("shared").cast("long")
    members_are_linked = 100 * overlap >= percent * (2 * F.col("n_shingles") - overlap)
    intra_class_links = F.when(members_are_linked, F.col("n_members") - 1).alias(
        "n_links"
    )
    singleton_components = classes.select(
        "class_id", "digest", F.col("class_id").alias("component_id"), intra_class_links
    )
    return (
        singleton_components.unionByName(
            matches.drop("neighbours"), allowMissingColumns=True
        )
        .unionByName(assignments, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(F.max("digest"), F.min("component_id"), F.sum("n_links"))
        .toDF("class_id", "digest", "component_id", "n_links")
        .where("n_links > 0")
        .drop("class_id")
    )
