"""K-means on integer vectors, which is deterministic across partitionings and machines.

Each iteration builds and broadcasts a vantage-point tree over the centroids. Tasks use it to find each vector's nearest
centroid and emit one partial sum per cluster, so vectors are never shuffled and a dominant cluster causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretscope.llm.arrays import to_list_array, from_list_array
from fretscope.llm.vantage_tree import VantagePointTree
from fretscope.scratch import checkpoint
from fretscope.shipping import ship_package

# The squared distance between any two integer vectors with at most this norm fits in 63 bits.
MAX_NORM = 1.5e9

# Limit on the total number of centroid components, which caps the broadcast tree at about 32 MB.
MAX_COMPONENTS = 1 << 23
MAX_CLUSTERS = 1 << 17


@dataclass(frozen=True)
class ClusteringResult:
    """The output of `cluster_vectors`.

    `assignments` is (vec_id, cluster, distance), `clusters` is (cluster, centroid, n_vectors, inertia), and `left_out`
    holds the input rows with invalid embeddings.
    """

    assignments: DataFrame
    clusters: DataFrame
    left_out: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int,
    dimensions: int,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    leaf_size: int = 4,
) -> ClusteringResult:
    """Run k-means on (vec_id, embedding) rows, quantizing each component x to the integer floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of '{seed}:{vec_id}'. Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floor of its
    cluster's mean. An empty cluster keeps its centroid. A final assignment follows the last iteration. Distances are
    squared, and `inertia` is their sum. `leaf_size` does not affect the result.

    Rows are returned unchanged in `left_out` if the embedding is null, does not have `dimensions` components, has a
    null or non-finite component, or has a norm above MAX_NORM after scaling. Duplicate rows are all counted, and null
    ids are chosen last as initial centroids. Fewer vectors than `n_clusters` produce fewer clusters, and empty input
    produces none. Other columns are ignored.
    """
    if (
        min(n_clusters, dimensions) < 1
        or n_clusters > MAX_CLUSTERS
        or n_clusters * dimensions > MAX_COMPONENTS
    ):
        raise ValueError(
            f"there must be 1 to {MAX_CLUSTERS} centroids of at most {MAX_COMPONENTS} components in all"
        )
    spark = embeddings.sparkSession
    ship_package(spark.sparkContext)
    is_valid = _is_valid_embedding(dimensions, scale)
    quantized = F.transform(
        "embedding", lambda x: F.floor(scale * x.cast("double")).cast("int")
    )
    vectors = checkpoint(
        embeddings.filter(is_valid).select("vec_id", quantized.alias("vector"))
    )

    centroids = _init_centroids(vectors, n_clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantagePointTree(centroids, leaf_size))
        centroids, previous_centroids = _update_centroids(vectors, tree), centroids
        tree.unpersist()
        if np.array_equal(centroids, previous_centroids):
            break
    assignments = checkpoint(
        _assign_clusters(
            vectors,
            spark.sparkContext.broadcast(VantagePointTree(centroids, leaf_size)),
        )
    )
    return ClusteringResult(
        assignments,
        _summarize_clusters(assignments, centroids),
        embeddings.filter(~is_valid),
    )


def _is_valid_embedding(dimensions: int, scale: int) -> Column:
    """Check an embedding's size and norm.

    The norm check also rejects null components, which make the sum of squares null, and NaN and infinity, which
    compare greater than any bound.
    """
    squared_norm = F.aggregate(
        "embedding",
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
    )
    return F.coalesce(
        (F.size("embedding") == dimensions) & (squared_norm <= (MAX_NORM / scale) ** 2),
        F.lit(False),
    )


def _init_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample_df = (
        vectors.select(id_hash.alias("draw"), "vector")
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(n_clusters)
    )
    return from_list_array(sample_df.toArrow()["vector"])[1]


def _batch_to_matrix(batch: pa.RecordBatch, tree: VantagePointTree) -> np.ndarray:
    return from_list_array(batch["vector"])[1].reshape(-1, tree.centroids.shape[1])


def _update_centroids(vectors: DataFrame, tree: Broadcast) -> np.ndarray:
    """Return the centroids after one iteration. Per-task sums fit in 64 bits; totals use decimals to avoid overflow."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(tree.value.centroids.shape, np.int64)
        counts = np.zeros(len(sums), np.int64)
        for batch in batches:
            matrix = _batch_to_matrix(batch, tree.value)
            cluster_ids, _ = tree.value.nearest(matrix)
            np.add.at(sums, cluster_ids, matrix.astype(np.int64))
            counts += np.bincount(cluster_ids, minlength=len(counts))
        nonempty_ids = np.flatnonzero(counts)
        sum_lists = to_list_array(
            sums.shape[1] * np.arange(len(nonempty_ids) + 1), sums[nonempty_ids].ravel()
        )
        yield pa.record_batch(
            {"cluster": nonempty_ids, "n": counts[nonempty_ids], "sums": sum_lists}
        )

    means = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, "cluster long, n long, sums array<long>")
        .selectExpr("cluster", "n", "posexplode(sums) AS (axis, part)")
        .groupBy("cluster", "axis")
        .agg(
            F.sum(F.col("part").cast("decimal(28, 0)")).alias("total"),
            F.sum("n").alias("n"),
        )
        .selectExpr("cluster", "axis", "(total - pmod(total, n)) div n AS mean")
        .toArrow()
    )
    centroids = tree.value.centroids.copy()
    centroids[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return centroids


def _assign_clusters(vectors: DataFrame, tree: Broadcast) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, distances = tree.value.nearest(
                _batch_to_matrix(batch, tree.value)
            )
            yield pa.record_batch(
                [batch["vec_id"], cluster_ids.astype(np.int32), distances], column_names
            )

    column_names = ["vec_id", "cluster", "distance"]
    return vectors.mapInArrow(
        assign_partition,
        vectors.select("vec_id")
        .schema.add("cluster", "integer")
        .add("distance", "long"),
    )


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    n_clusters, dimensions = centroids.shape
    centroid_lists = to_list_array(
        dimensions * np.arange(n_clusters + 1), centroids.ravel()
    )
    table = pa.table(
        {"cluster": np.arange(n_clusters, dtype=np.int32), "centroid": centroid_lists}
    )
    stats_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"),
        F.sum(F.col("distance").cast("decimal(28, 0)")).alias("inertia"),
    )
    return checkpoint(
        assignments.sparkSession.createDataFrame(table)
        .join(stats_df, "cluster", "left")
        .fillna(0)
    )
