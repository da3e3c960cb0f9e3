"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretscope.operators.joins import skew_safe_join
from fretscope.scratch import checkpoint, checkpoint_and_count
from fretscope.shipping import ship_package

# Maximum number of narrow rows (a few integers each) to process in a single task.
MAX_ROWS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return (vertex, component) for the edge list (a, b). Each component is identified by one of its vertices.

    Each round contracts every vertex into the lowest-hash vertex among itself and its neighbours. This shrinks any
    graph, including stars and long chains, by a constant factor. Once at most `max_task_rows` edges remain, a single
    task runs union-find on them. Self-loops are ignored.
    """
    unique_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    unique_edges, n_edges = checkpoint_and_count(unique_edges)
    if n_edges <= max_task_rows:
        ship_package(edges.sparkSession.sparkContext)
        return unique_edges.coalesce(1).mapInArrow(
            _union_find, "vertex long, component long"
        )

    def hash_rank(vertex_col: str):
        return F.struct(
            F.xxhash64(F.lit(depth), vertex_col).alias("draw"),
            F.col(vertex_col).alias("id"),
        )

    endpoints = unique_edges.select(
        F.explode(F.array("a", "b")).alias("vertex"),
        F.least(hash_rank("a"), hash_rank("b")).alias("best"),
    )
    vertex_map = checkpoint(
        endpoints.groupBy("vertex").agg(F.min("best")["id"].alias("into"))
    )
    contracted = unique_edges
    for endpoint in ("a", "b"):
        remapped = skew_safe_join(
            contracted,
            vertex_map.withColumnRenamed("vertex", endpoint),
            [endpoint],
            "inner",
            keys_from=unique_edges,
        )
        contracted = remapped.drop(endpoint).withColumnRenamed("into", endpoint)
    components = connected_components(
        contracted, max_task_rows, depth + 1
    ).withColumnRenamed("vertex", "into")
    return skew_safe_join(vertex_map, components, ["into"]).select(
        "vertex", F.coalesce("component", "into").alias("component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(vertex: int) -> int:
        while (parent_vertex := parent.setdefault(vertex, vertex)) != vertex:
            parent[vertex] = parent[parent_vertex]
            vertex = parent[parent_vertex]
        return vertex

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    vertices = list(parent)
    columns = {
        "vertex": vertices,
        "component": [find_root(vertex) for vertex in vertices],
    }
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
