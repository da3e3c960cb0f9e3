from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from fretscope.llm import mixing, queries
from fretscope.llm.mixing import assign_cyclic_weights, plan_mix
from fretscope.scratch import checkpoint_and_count
from tests.llm.corpus import (
    frame,
    tokenize_lowercase,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    targets = dict.fromkeys(sizes, 0)
    remaining, active_sources = Fraction(budget) * sum(sizes.values()), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in active_sources)
            for source in active_sources
        }
        capped = {
            source: cap
            for source in active_sources
            if shares[source] > (cap := max_epochs * sizes[source])
        }
        targets |= capped or shares
        remaining, active_sources = remaining - sum(
            capped.values()
        ), active_sources - set(capped or shares)
    return targets


def reference_copy_counts(
    draw_sizes: list[tuple[int, int]], target: Fraction
) -> dict[int, int]:
    """Return the copy count per draw for one source by scanning its (draw, size) pairs in sorted order."""
    words_by_draw = Counter()
    for draw, size in draw_sizes:
        words_by_draw[draw] += size
    epochs, remainder = divmod(target, words_by_draw.total())
    copies = {}
    for draw in sorted(+words_by_draw):
        copies[draw] = epochs + (2 * remainder >= words_by_draw[draw])
        remainder -= words_by_draw[draw]
    return copies


def assert_matches_reference(mix, weights: dict, budget: float) -> None:
    measured_rows = mix.measured.collect()
    draws_by_source = defaultdict(list)
    for row in measured_rows:
        draws_by_source[row.origin.source].append((row.draw, row.size))
    sizes = {
        source: sum(size for _, size in rows)
        for source, rows in draws_by_source.items()
    }
    targets = reference_targets(sizes, weights, budget)
    copies = {
        source: reference_copy_counts(rows, targets[source])
        for source, rows in draws_by_source.items()
        if sizes[source]
    }
    expected = [
        (row.doc_id, row.size and row.size * copies[row.origin.source][row.draw])
        for row in measured_rows
    ]
    allocations = mix.allotments(budget).collect()
    assert Counter((row.doc_id, row.taken) for row in allocations) == Counter(expected)
    assert all(row.source_size == sizes[row.source] for row in allocations)
    assert all(
        row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        for row in allocations
    )


@pytest.fixture
def skewed(spark):
    rng = Random(4)
    sources = rng.choices(["hot", "a", "b", "tiny", None], [60, 20, 15, 1, 4], k=1500)
    return frame(
        spark,
        [(i, "w " * rng.randint(0, 60), source) for i, source in enumerate(sources)],
        DOCS,
    )


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_histogram_selection_matches_sorting_and_smaller_budgets_are_subsets(
    spark, skewed, bucket_bits
):
    weights = {"hot": 1, "a": 4, "b": 2, "tiny": 5, None: 2}
    budgets = (0.0, 0.125, 1.0, 1.75, 4.0)
    mix = plan_mix(
        skewed, frame(spark, weights.items(), WEIGHTS), budgets, bucket_bits=bucket_bits
    )
    mixes = []
    for budget in budgets:
        assert_matches_reference(mix, weights, budget)
        mixes.append(
            {(row.doc_id, row.epoch) for row in mix.documents(skewed, budget).collect()}
        )
    assert (
        set() == mixes[0] < mixes[1] < mixes[2] < mixes[3] < mixes[4]
        and len(mixes[4]) == 3 * 1500
    )
    copies = Counter({row.doc_id: row.copies for row in mix.allotments().collect()})
    assert Counter(doc_id for doc_id, _ in mixes[2]) == copies


def test_mix_is_independent_of_join_strategy_and_partitioning(spark, skewed, settings):
    weights = assign_cyclic_weights(skewed, (5, 2, 1))
    assert dict(weights.collect()) == {"a": 5, "b": 2, "hot": 1, "tiny": 5, None: 2}
    baseline = plan_mix(skewed, weights).allotments().sort("doc_id").collect()
    assert (
        baseline
        != plan_mix(skewed, weights, seed=2).allotments().sort("doc_id").collect()
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_join_df = plan_mix(skewed.repartition(7), weights).allotments()
    assert (
        "_salt" in get_executed_plan(shuffle_join_df)
        and shuffle_join_df.sort("doc_id").collect() == baseline
    )


def test_refines_only_boundary_bucket_without_sorting_documents(spark, monkeypatch):
    refined_row_counts = []

    def checkpoint_spy(df):
        checkpointed_df, count = checkpoint_and_count(df)
        assert not any(
            keyword in get_executed_plan(df)
            for keyword in ("Python", "Arrow", "Pandas")
        )
        refined_row_counts.extend(
            [count] if df.columns == ["origin", "size", "draw"] else []
        )
        return checkpointed_df

    monkeypatch.setattr(mixing, "checkpoint", checkpoint_spy)
    docs = spark.range(64_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'s' AS source"
    )
    mix = plan_mix(docs, frame(spark, [("s", 1)], WEIGHTS), [0.3], bucket_bits=6)
    assert 800 < refined_row_counts[0] < 1200 and refined_row_counts[1] < 40
    sampled_df = mix.documents(docs, 0.3)
    assert sampled_df.count() == 19_200
    assert "Sort" not in get_executed_plan(
        sampled_df
    ) and "hashpartitioning" not in get_executed_plan(sampled_df)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t\n", "empty"),
        (None, "a b", None),
        (None, "c d e", None),
        (3, "x", "unlisted"),
    ]
    rows += [(4, "same three words", "twins")] * 3 + [
        (5, "w w " * 400_000, "long"),
        (6, "x", "nan"),
        (7, "x", ""),
    ]
    weight_rows = [("empty", 1), (None, 1), (None, 2), ("twins", 1), ("long", 1)]
    weight_rows += [("nan", float("nan")), ("", None), ("gone", 9)]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCS),
        "size",
        "draw",
        "origin",
        "row",
        "copies",
        "epoch",
        "weight",
    )
    mix = plan_mix(
        docs,
        with_conflicting_columns(frame(spark, weight_rows, WEIGHTS), "origin"),
        [0.00001, 1.0],
    )
    for budget in mix.budgets:
        assert_matches_reference(
            mix, {"empty": 1, None: 3, "twins": 1, "long": 1}, budget
        )
    mixed_df = mix.documents(docs)
    assert (
        mixed_df.columns == docs.columns
        and mixed_df.where(F.col("row") != "clash").isEmpty()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 6, 4: 9, 5: 1}
    with pytest.raises(ValueError, match="planned for"):
        mix.allotments(0.5)


def test_empty_tables(spark):
    empty_df = frame(spark, [], DOCS)
    single_row_df = frame(spark, [(1, "a", "s")], DOCS)
    assert (
        plan_mix(empty_df, assign_cyclic_weights(empty_df, (5, 2, 1)))
        .allotments()
        .isEmpty()
    )
    assert plan_mix(
        single_row_df, frame(spark, [], WEIGHTS)
    ).allotments().collect() == [(1, "s", 1, 1, 0.0, 0, 0)]


def test_source_mix_meets_targets_on_stored_documents(spark, data_dir):
    docs = {
        i: (len(tokenize_lowercase(text)), s)
        for i, text, s in stored(data_dir, "documents", "doc_id", "text", "source")
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for size, source in docs.values():
        sizes[source], max_doc_sizes[source] = sizes[source] + size, max(
            max_doc_sizes[source], size
        )
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}, 1.0
    )
    rows = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, (row.size, row.source)) for row in rows) == sorted(
        docs.items()
    )
    for row in rows:
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
