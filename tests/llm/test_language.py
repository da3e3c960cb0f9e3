from itertools import combinations, product
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm import queries
from fretscope.llm.language import (
    LanguageFamily,
    fit_language_model,
    gram_features,
    identify_languages,
)
from tests.llm.corpus import (
    frame,
    measure_peak_memory_mb,
    stored,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages: three that share most of their syllables, and one that shares none.
SYLLABLES = {
    "aa": "ka to mi ru sen",
    "ab": "ka to mi ru lof",
    "ac": "ka to mi ru wip",
    "zz": "жу ры ща фе",
}


def sentence(language: str, rng: Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(12)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (sentence(language, rng), language) for language in SYLLABLES for _ in range(60)
    ]
    return frame(
        spark,
        rows + [rows[0]] * 200 + [(None, "aa"), ("ka", None), ("123", "digits")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, {"a": ("aa", "ab", "ac")}, max_documents=200)


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert 0.15 < len(is_correct) / len(rows) < 0.25 and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_distinguishes_similar_languages_within_family(model):
    n_pairwise_classifiers = {
        family.languages: family.duels.shape[1] for family in model.families
    }
    assert n_pairwise_classifiers == {("aa", "ab", "ac"): 3, ("zz",): 0}
    rng, labels = Random(2), list(SYLLABLES) * 50
    predicted, _ = model.predict([sentence(language, rng) for language in labels])
    assert (predicted == labels).mean() >= 0.98


def test_model_is_independent_of_partitioning(labelled, model):
    repartitioned_model = fit_language_model(
        labelled.repartition(7), {"a": ("aa", "ab", "ac")}, max_documents=200
    )
    assert (repartitioned_model.weights == model.weights).all()


def test_features_are_independent_of_batching():
    texts = ["a", "", "Ab, c", "12", "é!", "x" * 9]
    assert all(
        (gram_features([text])[0] == row).all()
        for text, row in zip(texts, gram_features(texts))
    )


def reference_features(text: str) -> np.ndarray:
    words = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text
    ).split()
    symbols = (
        [ord(character) + 1 for character in "\0".join(["", *words, ""])]
        if words
        else []
    )
    counts = np.zeros(2**14)
    for start in range(len(symbols)):
        ngram_hash = 0
        for symbol in symbols[start : start + 4]:
            ngram_hash = ((ngram_hash ^ ngram_hash >> 15) + symbol) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 18] += 1
    return np.sqrt(counts / max(counts.sum(), 1))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("aAbİж木 .\n1", max_size=30), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 1000]),
)
def test_features_match_reference_for_any_slice_size(texts, slice_chars):
    with patch("fretscope.llm.language._SLICE_CHARS", slice_chars):
        assert np.allclose(
            gram_features(texts),
            [reference_features(text) for text in texts],
            atol=1e-6,
        )


def test_peak_memory_is_bounded_for_ten_million_characters():
    assert measure_peak_memory_mb(gram_features, ["Ein längerer Satz. " * 530_000]) < 60


def test_family_decision_matches_one_vs_one_voting_including_ties():
    languages = ("a", "b", "c", "d")
    margin_grid = list(product([-2.0, -1.0, 0.0, 1.0], repeat=6))
    expected = []
    for margins in margin_grid:
        language_margins = {name: [] for name in languages}
        for (first, second), margin in zip(combinations(languages, 2), margins):
            language_margins[first].append(margin)
            language_margins[second].append(-margin)
        _, min_margin, winner = max(
            (
                sum(margin > 0 for margin in language_margins[name]),
                min(language_margins[name]),
                name,
            )
            for name in languages
        )
        expected.append((winner, min_margin))
    assert (
        list(zip(*LanguageFamily(languages, np.eye(6)).decide(np.array(margin_grid))))
        == expected
    )


def test_edge_case_rows(spark, model):
    mixed_language_text = "katosen " * 2000 + "журы " * 200_000
    expected = {
        None: "und",
        "": "und",
        "12 ½ Ⅳ ⓐ?!": "und",
        "ЖУРЫ": "zz",
        "lofkalof": "ab",
        mixed_language_text: "zz",
    }
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in expected] * 2),
        "score",
        "lang_pred",
        "lang",
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == list(expected.values()) * 2
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_empty_tables_and_single_language(spark, model):
    assert identify_languages(frame(spark, []), model).collect() == []
    for rows, expected in (([], ("und", 0.0)), ([("hello", "en")], ("en", 1.0))):
        predictions = identify_languages(
            frame(spark, [(1, "word")]),
            fit_language_model(frame(spark, rows, LABELLED_SCHEMA)),
        )
        assert (predictions.first().lang_pred, predictions.first().score) == expected


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(labelled, max_languages=2)
