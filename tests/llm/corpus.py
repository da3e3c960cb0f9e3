"""Small test corpora and brute-force reference implementations shared by several tests."""

import re
import string
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope.sources.tables import create_small_df

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_small_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def reference_jaccard_join(
    docs: list[tuple], size: int = 5, percent: int = 80
) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(docs):
        words = tokenize_lowercase(text)
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component = {doc_id: doc_id for doc_id in shingles}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    degrees = Counter(vertex for edge in edges for vertex in edge)
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def reference_contamination(
    docs: list[tuple], items: list[tuple], size: int = 10
) -> list[tuple]:
    """Return (doc_id, n_words, matched word positions, matched item ids) for each document."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text, pattern)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        words = tokenize_lowercase(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids - {None})
        results.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_ids))
        )
    return results


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_join_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the output row count of each join in its plan."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        children = node.children()
        row_counts += (
            [node.metrics().apply("numOutputRows").value()] if "Join" in name else []
        )
        stack += (
            [node.plan()]
            if name.endswith("QueryStageExec")
            else map(children.apply, range(children.size()))
        )
    return row_counts


def measure_peak_memory_mb(func, *args) -> float:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
