from hashlib import sha256
from random import Random

import pytest

from fretscope.llm import decontamination, queries
from fretscope.llm.decontamination import find_contamination
from tests.llm.corpus import (
    frame,
    random_words,
    get_join_row_counts,
    reference_contamination,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id string, text string"


def assert_equals_brute_force(result, docs, items):
    rows = result.with_items().collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            [pos for span in r.spans for pos in range(*span)],
            r.item_ids,
        )
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_contamination(docs, items), key=repr
    )
    assert all(
        row.n_hit == sum(span.end - span.start for span in row.spans) for row in rows
    )


@pytest.mark.parametrize("gram_words", [1, 6, 12])
def test_matches_brute_force_with_hash_ties_from_small_vocabulary(spark, gram_words):
    rng = Random(gram_words)
    items = [
        (f"item{n}", " ".join(rng.choices("abc", [6, 1, 1], k=rng.randint(7, 25))))
        for n in range(15)
    ]
    docs = [
        (n, " ".join(rng.choices("abc", [4, 1, 1], k=rng.randint(0, 60))))
        for n in range(60)
    ]
    result = find_contamination(
        frame(spark, docs), frame(spark, items, ITEMS_SCHEMA), gram_words=gram_words
    )
    assert_equals_brute_force(result, docs, items)


def test_benchmark_exceeding_broadcast_and_prefilter_limits(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", 64)
    rng = Random(5)
    item_words = random_words(rng, 40)
    docs = [
        (n, " ".join(random_words(rng, 9) + item_words[n % 20 : n % 20 + 9 + n % 3]))
        for n in range(90)
    ]
    items = [("only", " ".join(item_words))]
    assert_equals_brute_force(
        find_contamination(frame(spark, docs), frame(spark, items, ITEMS_SCHEMA)),
        docs,
        items,
    )


def test_shared_preamble_does_not_cause_join_explosion(spark, tmp_path):
    rng = Random(8)
    preamble = random_words(rng, 14)
    items = [(n, " ".join(preamble + random_words(rng, 12))) for n in range(400)]
    docs = [(n, " ".join(random_words(rng, 5) + preamble)) for n in range(200)]
    docs += [(200, items[7][1][30:]), (201, "")]
    tables = {
        "documents": frame(spark, docs),
        "benchmark": frame(spark, items, "item_id long, text string"),
    }
    result = find_contamination(*tables.values())
    assert max(get_join_row_counts(result.documents)) <= 3 * 5 * len(docs)

    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_contamination(docs, items)
    ]
    assert (
        sorted(queries.benchmark_contamination(spark, str(tmp_path)).collect())
        == expected
    )


def test_edge_case_rows(spark):
    passage = " ".join(random_words(Random(6), 12))
    long_text = f"{' '.join(random_words(Random(7), 300_000))} {passage}"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, passage.upper().replace(" ", ", ")),
        (4, passage),
        (None, "x Lone y"),
    ]
    docs += [
        (5, long_text),
        (6, "lone"),
        (6, "lone"),
        (7, "alone"),
        (8, "no name here"),
    ]
    docs += [(9, "CAFÉ olé"), (10, "café olé")]
    items = [
        ("a", passage),
        ("a", passage),
        ("b", "LONE"),
        ("c", None),
        ("d", "..."),
        (None, "no name"),
    ]
    items += [("e", "Café olé")]
    docs_df = with_conflicting_columns(
        frame(spark, docs), "row", "marks", "item_id", "n_hit"
    )
    assert_equals_brute_force(
        find_contamination(docs_df, frame(spark, items, ITEMS_SCHEMA)), docs, items
    )


def test_empty_tables(spark):
    assert (
        find_contamination(frame(spark, []), frame(spark, [("a", "b")], ITEMS_SCHEMA))
        .with_items()
        .collect()
        == []
    )
    result = find_contamination(
        frame(spark, [(1, "a b")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert result.with_items().collect() == [(1, 2, 0, [], [])]
