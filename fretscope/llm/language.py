"""Two-stage language identification: predict the language family, then classify one-vs-one within that family.

Both stages use linear SVMs on hashed character n-grams. Each one-vs-one classifier is trained only on its two
languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretscope.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    chunk_slices,
)
from fretscope.llm.characters import (
    LETTER,
    to_code_points,
    kind_table,
    lower_case_table,
)
from fretscope.llm.fitting import draw
from fretscope.llm.worker_memory import get_stage_cache
from fretscope.shipping import ship_package

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_SPACE_SYMBOL = 1
_SLICE_CHARS = 1 << 18
_CHUNK_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}

# Maximum word counts of the excerpts that augment each sampled text, since short texts are the hardest to classify.
_EXCERPT_WORDS = (3, 12)

# Sigmoid slope, chosen so that a margin of 1 gives a score of 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class LanguageFamily:
    """A family's languages and one-vs-one weights. `duels` has one column per pair, in `combinations` order."""

    languages: tuple[str, ...]
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most votes and its minimum margin. Ties go to the higher margin, then the last."""
        first, second = np.triu_indices(len(self.languages), 1)
        margins = np.full(
            (len(features), len(self.languages), len(self.languages)), np.inf
        )
        margins[:, first, second] = features @ self.duels
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        best_indices = np.lexsort((min_margins, (margins > 0).sum(axis=2)))[:, -1]
        return (
            np.array(self.languages, object)[best_indices],
            min_margins[np.arange(len(features)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language families and their one-vs-rest weights, with one column per family."""

    families: tuple[LanguageFamily, ...]
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        features = gram_features(texts)
        margins = features @ self.weights
        has_letter = features.any(axis=1)
        for family_index, family in enumerate(self.families):
            rows = np.flatnonzero(has_letter & (margins.argmax(axis=1) == family_index))
            runner_up = np.delete(margins[rows], family_index, axis=1).max(
                axis=1, initial=-np.inf
            )
            languages[rows], pairwise_margins = family.decide(features[rows])
            scores[rows] = _margins_to_scores(
                (margins[rows, family_index] - runner_up) / 2
            ) * _margins_to_scores(pairwise_margins)
        return languages, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, computed from each row's full text alone.

    The score ranges from 0 to 1 and increases with the margins of both stages; it is not a calibrated probability.
    Null texts and texts without letters get 'und' and 0, as does every text if the model has no languages. Duplicate
    rows get the same prediction, ties are broken deterministically, existing columns with the output names are
    overwritten, and empty input gives empty output.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(sc)
    broadcast_model = sc.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        get_stage_cache()
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for rows in chunk_slices(texts, **_CHUNK_LIMITS):
            languages[rows], scores[rows] = broadcast_model.value.predict(
                texts[rows].fill_null("").to_pylist()
            )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    # Marked non-deterministic only to stop Spark from inlining the UDF call into a downstream filter.
    predictions = docs.withColumn(
        "score", predict.asNondeterministic()(F.col("text").cast("string"))
    )
    return predictions.withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")}
    )


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_documents: int = 2000,
    max_languages: int = 200,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on at most `max_documents` distinct (text, lang) rows, sampled with an equal quota per language.

    Rows with a null in either column and texts without letters are ignored. To bound the model size, more than
    `max_languages` languages raise a ValueError. `cost` is the SVM penalty (C) for margin violations.
    """
    examples = _build_training_examples(labelled, max_documents, max_languages)
    labels = examples["lang"].to_numpy()
    offsets, indices = from_list_array(examples["indices"])
    vectors = list(
        zip(
            np.split(indices, offsets[1:-1]),
            np.split(from_list_array(examples["values"])[1], offsets[1:-1]),
        )
    )

    def fit_classifiers(
        label_splits: list[tuple[Sequence[str], Sequence[str]]],
    ) -> np.ndarray:
        weights = np.zeros((1 << _FEATURE_BITS, len(label_splits)), np.float32)
        for column, (positive_labels, other_labels) in enumerate(label_splits):
            rows = np.flatnonzero(np.isin(labels, [*positive_labels, *other_labels]))
            weights[:, column] = fit_linear_svm(
                [vectors[row] for row in rows],
                np.isin(labels[rows], positive_labels),
                cost,
            )
        return weights

    language_to_family = {
        language: name for name, languages in families.items() for language in languages
    }
    all_languages, groups = sorted(set(labels)), {}
    for language in all_languages:
        groups.setdefault(language_to_family.get(language, (language,)), []).append(
            language
        )
    family_models = [
        LanguageFamily(
            tuple(group),
            fit_classifiers([([a], [b]) for a, b in combinations(group, 2)]),
        )
        for group in groups.values()
    ]
    return LanguageModel(
        tuple(family_models),
        fit_classifiers([(group, all_languages) for group in groups.values()]),
    )


def gram_features(texts: Sequence[str]) -> np.ndarray:
    """Return the square roots of each text's hashed 1- to 4-gram relative frequencies, or zeros if it has no letters.

    Letters are lowercased and each run of other characters collapses to one space. Long texts are counted in slices.
    """
    is_long = [len(text) > _SLICE_CHARS for text in texts]
    counts = _count_ngrams(
        *_encode_symbols(
            [" " if too_long else f" {text}" for text, too_long in zip(texts, is_long)]
        )
    )
    for row in np.flatnonzero(is_long):
        counts[row] = _count_ngrams_chunked(texts[row])
    frequencies = counts.astype(np.float32)
    frequencies *= 1 / np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    frequencies[counts.sum(axis=1) == 1] = 0
    return np.sqrt(frequencies, out=frequencies)


def _encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as letter and space symbols, each ending in a space. Return the symbols and the count per text."""
    code_points, offsets = to_code_points(texts)
    is_letter = (kind_table().take(code_points) & LETTER) > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    symbols = (lower_case_table().take(code_points) * is_letter)[keep_mask] + np.uint32(
        _SPACE_SYMBOL
    )
    return symbols, np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)


def _count_ngrams(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count hashed n-grams per text. N-grams that cross a text boundary go to an overflow row, which is discarded."""
    ends = np.cumsum(lengths)
    n_features = 1 << _FEATURE_BITS
    overflow_start = len(lengths) * n_features
    row_starts = np.repeat(np.arange(len(lengths)) * n_features, lengths)
    hashes, flat_indices = np.zeros_like(symbols), []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + np.roll(symbols, -shift)) * np.uint32(
            0x9E3779B1
        )
        flat_indices.append(row_starts + (hashes >> (32 - _FEATURE_BITS)))
        row_starts[ends - np.minimum(shift + 1, lengths)] = overflow_start
    return np.bincount(np.concatenate(flat_indices), minlength=overflow_start)[
        :overflow_start
    ].reshape(-1, n_features)


def _count_ngrams_chunked(text: str) -> np.ndarray:
    """Count n-grams slice by slice, prepending the previous tail and subtracting its n-grams to avoid double counting."""
    tail = np.uint32([_SPACE_SYMBOL])
    (counts,) = _count_ngrams(tail, np.array([1]))
    for start in range(0, len(text), _SLICE_CHARS):
        end = start + _SLICE_CHARS
        symbols, _ = _encode_symbols([text[start:end]])
        word_may_continue = end < len(text) and text[end - 1].isalpha()
        joined = np.append(
            tail,
            symbols[
                int(symbols[0] == tail[-1] == _SPACE_SYMBOL) : len(symbols)
                - word_may_continue
            ],
        )
        joined_counts, tail_counts = _count_ngrams(
            np.append(joined, tail), np.array([len(joined), len(tail)])
        )
        counts = counts + joined_counts - tail_counts
        tail = joined[1 - _MAX_NGRAM_LENGTH :]
    return counts


def fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    cost: float,
    max_epochs: int = 30,
) -> np.ndarray:
    """Return the weights that minimise the squared hinge loss, using dual coordinate descent (Hsieh et al., ICML 2008).

    `vectors` are sparse (indices, values) pairs and must have unit L2 norm.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = (
                signs[row] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[indices] += step * signs[row] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights


def _margins_to_scores(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def _build_training_examples(
    labelled: DataFrame, max_documents: int, max_languages: int
) -> pa.Table:
    """Collect sparse feature vectors for a sample. Executors featurize, so the result size is independent of text length."""
    ship_package(labelled.sparkSession.sparkContext)
    valid_df = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > min(max_languages, max_documents):
        raise ValueError(
            f"there are more than {min(max_languages, max_documents)} languages"
        )
    quota = max_documents // max(len(counts), 1)
    sample_fraction = F.coalesce(
        *[F.when(F.col("lang") == lang, 1.5 * quota / count) for lang, count in counts],
        F.lit(0.0),
    )
    sampled_df = (
        valid_df.withColumn("draw", draw("text"))
        .filter(F.col("draw") < sample_fraction)
        .distinct()
    )
    ranked_df = sampled_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    schema = "lang string, draw double, indices array<short>, values array<float>"
    examples = (
        ranked_df.filter(F.col("rank") <= quota)
        .mapInArrow(_featurize_batches, schema)
        .toArrow()
    )
    return examples.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], **_CHUNK_LIMITS):
            chunk = batch[chunk_slice]
            features = gram_features(
                [
                    example
                    for text in chunk["text"].to_pylist()
                    for example in _with_excerpts(text)
                ]
            )
            nonempty_rows = np.flatnonzero(features.any(axis=1))
            row_indices, feature_indices = np.nonzero(features)
            offsets = lengths_to_offsets(np.bincount(row_indices)[nonempty_rows])
            yield (
                chunk.select(["lang", "draw"])
                .take(nonempty_rows // (1 + len(_EXCERPT_WORDS)))
                .append_column(
                    "indices", to_list_array(offsets, feature_indices.astype(np.int16))
                )
                .append_column(
                    "values",
                    to_list_array(offsets, features[row_indices, feature_indices]),
                )
            )


def _with_excerpts(text: str) -> Iterator[str]:
    yield text
    rng = Random(text)
    slice_start = rng.randint(0, max(0, len(text) - _SLICE_CHARS))
    words = text[slice_start : slice_start + _SLICE_CHARS].split()
    for max_words in _EXCERPT_WORDS:
        start = rng.randrange(len(words) or 1)
        yield " ".join(words[start : start + rng.randint(1, max_words)])
