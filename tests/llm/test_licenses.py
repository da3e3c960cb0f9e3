import re
from random import Random

import pytest

from fretscope.llm import queries
from fretscope.llm.license_templates import LICENSE_NOTICES, load_common_templates
from fretscope.llm.licenses import LshConfig, scan_licenses
from fretscope.operators import joins
from tests.llm.corpus import frame, random_words, stored, with_conflicting_columns

TEMPLATES_SCHEMA = "license string, terms string, text string"


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def word_trigrams(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(percent=60, window=8, rows=3, recall=0.99)]
)
def test_band_count_is_minimal_for_target_recall(banding):
    band_miss_probability = (
        1 - (banding.overlap / (2 * banding.window - banding.overlap)) ** banding.rows
    )
    assert (
        band_miss_probability**banding.bands
        <= 1 - banding.recall
        < band_miss_probability ** (banding.bands - 1)
    )


def test_matches_substring_search_on_stored_documents(spark, data_dir):
    notices = [
        (name, " ".join(tokenize_words(text)))
        for name, (_, *texts) in LICENSE_NOTICES.items()
        for text in texts
    ]
    texts = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: sorted({name for name, notice in notices if notice in text})
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_notices(spark, data_dir).collect()
    } == expected


def test_edited_copies_match_only_when_containment_meets_threshold(
    spark, as_on_a_cluster
):
    rng = Random(1)
    templates = {
        f"t{size}": random_words(rng, size) for size in [*range(3, 30), 60, 200]
    }
    docs, expected = [], {}
    for doc_id in range(700):
        name, words = rng.choice(list(templates.items()))
        edit_positions = rng.sample(
            range(len(words)), rng.randint(0, 1 + len(words) // 10)
        )
        edited_words = [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        prefix = random_words(rng, rng.randint(0, 9))
        docs.append(
            (
                doc_id,
                " ".join(prefix + edited_words + random_words(rng, rng.randint(0, 3))),
            )
        )
        containment = len(word_trigrams(edited_words) & word_trigrams(words)) / len(
            word_trigrams(words)
        )
        expected[doc_id] = (
            [(len(prefix), len(words), name, "any", containment)]
            if containment >= 0.8
            else []
        )
    templates_df = frame(
        spark,
        [(name, "any", " ".join(words)) for name, words in templates.items()],
        TEMPLATES_SCHEMA,
    )
    assert {
        row.doc_id: row.matches
        for row in scan_licenses(frame(spark, docs), templates_df).collect()
    } == expected


def test_detects_copies_with_inserted_phrases(spark):
    rng = Random(3)
    templates = {f"t{size}": random_words(rng, size) for size in (20, 35, 60, 150)}
    docs, expected = [], {}
    for doc_id in range(300):
        name, words = rng.choice(list(templates.items()))
        edited_words = list(words)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(edited_words))
            edited_words[pos:pos] = random_words(rng, rng.randint(1, len(words) // 4))
        docs.append(
            (
                doc_id,
                " ".join(random_words(rng, 50) + edited_words + random_words(rng, 50)),
            )
        )
        expected[doc_id] = [name] * (
            len(word_trigrams(edited_words) & word_trigrams(words))
            >= 0.8 * len(word_trigrams(words))
        )
    templates_df = frame(
        spark,
        [(name, "any", " ".join(words)) for name, words in templates.items()],
        TEMPLATES_SCHEMA,
    )
    actual_pairs = {
        (row.doc_id, name)
        for row in scan_licenses(frame(spark, docs), templates_df).collect()
        for name in row.licenses
    }
    expected_pairs = {
        (doc_id, name) for doc_id, names in expected.items() for name in names
    }
    assert actual_pairs <= expected_pairs and len(actual_pairs) >= 0.99 * len(
        expected_pairs
    )


def test_selects_best_match_among_similar_templates(spark):
    words = random_words(Random(4), 100)
    variants = [
        (f"v{pos:02d}", "any", " ".join([*words[:pos], "other", *words[pos + 1 :]]))
        for pos in range(40)
    ]
    result_df = scan_licenses(
        frame(spark, [(1, variants[0][2])]), frame(spark, variants, TEMPLATES_SCHEMA)
    )
    assert result_df.first().licenses == ["v00"]


def test_similar_notices_and_edge_case_rows(spark):
    notices = [
        (name, text) for name, (_, *texts) in LICENSE_NOTICES.items() for text in texts
    ]
    mit = LICENSE_NOTICES["MIT"][-1]
    filler = " ".join(random_words(Random(2), 100_000))
    cases = [(text.upper().replace(" ", "\n * "), [name]) for name, text in notices]
    cases += [(None, []), ("", []), ("all rights", []), (f"{filler} {mit}", ["MIT"])]
    cases += [
        (mit.replace("of charge", "of any and all charge"), ["MIT"]),
        (f"{mit[:300]} {filler} {mit[300:]}", []),
    ]
    cases += [
        (
            "All rights reserved. Licensed under CC BY 4.0. " * 500,
            ["CC-BY-4.0", "all-rights-reserved"],
        )
    ]
    docs = [(n, text) for n, (text, _) in enumerate(cases)] + [
        (None, mit),
        (0, cases[0][0]),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, docs), "license", "words", "key", "matches"
    )
    templates_df = load_common_templates(spark).union(
        frame(spark, [("x", None, None), ("y", "z", "all rights")], TEMPLATES_SCHEMA)
    )
    actual = scan_licenses(docs_df, templates_df.union(templates_df)).collect()
    expected = {n: names for n, (_, names) in enumerate(cases)} | {None: ["MIT"]}
    assert len(actual) == len(docs)
    assert {row.doc_id: row.licenses for row in actual} == expected


def test_empty_tables(spark):
    assert scan_licenses(frame(spark, []), load_common_templates(spark)).collect() == []
    docs = frame(spark, [(1, "All rights reserved.")])
    assert (
        scan_licenses(docs, frame(spark, [], TEMPLATES_SCHEMA)).first().licenses == []
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_duplicate_ids_are_matched_independently(
    spark, as_on_a_cluster, monkeypatch, doc_id
):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    docs = [
        (doc_id, f"{'word ' * offset}All rights reserved.")
        for offset in [*range(200), 0]
    ] + [(doc_id, "no notice here")]
    actual = scan_licenses(frame(spark, docs), load_common_templates(spark)).collect()
    assert {row.doc_id for row in actual} == {doc_id}
    assert sorted([match.word_start for match in row.matches] for row in actual) == [
        [],
        [0],
        *([n] for n in range(200)),
    ]
