"""Quality filters with thresholds calibrated to bound the false rejection rate, using only built-in functions.

Implements Learn then Test (Angelopoulos et al., 2021). The rule thresholds form a grid of levels, from loose to strict,
that is fixed before any label is seen, so all labelled documents serve as a holdout set. Each stratum uses
fixed-sequence testing with an exact binomial test, and a Bonferroni correction is applied across strata.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretscope.llm.columns import bind_once
from fretscope.operators.joins import broadcast_if_small
from fretscope.scratch import checkpoint, checkpoint_and_count

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
NUM_LEVELS = 21

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when the ratio of two metrics (`count` / `per`) exceeds the cutoff."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    def cutoffs(self) -> list[float]:
        """Return the geometrically spaced cutoffs, one per level. Level 0 rejects nothing."""
        ratio = self.strictest / self.loosest
        return [
            math.inf,
            *(
                self.loosest * ratio ** (step / (NUM_LEVELS - 1))
                for step in range(NUM_LEVELS)
            ),
        ]

    def first_failing_level(self) -> Column:
        value = F.coalesce(F.try_divide(self.count, self.per), F.lit(0.0))
        return F.size(F.filter(F.lit(self.cutoffs()), lambda cutoff: value <= cutoff))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 2.0, 0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.95, 0.3),
    QualityRule("capitals", "n_capitals", "word_chars", 0.95, 0.2),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.35),
    QualityRule("stutter", "n_stutters", "n_words", 0.8, 0.1),
    QualityRule("long_words", "word_chars", "n_words", 40.0, 9.0),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return doc_id, stratum, the quality metrics, base_failed, level, failed_rules and kept for each input row.

    A text fails the base rules if it has fewer than 10 words or more than 20% of them are in repeated 5-grams. The
    other rules apply at the level that `calibrate_cutoffs` selects from the labels (doc_id, quality: 1 good, 0 bad).
    With probability `confidence`, they reject at most a fraction `risk` of the good documents that pass the base
    rules, in all strata simultaneously. This assumes the labelled documents are a random sample.

    Null or blank text has all metrics equal to 0 and fails the base rules. Null is treated as its own stratum.
    Duplicate rows and null doc_ids are preserved. A stratum with too few labels gets level 0, where only the base
    rules apply. Other columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    metrics_df = checkpoint(compute_quality_metrics(docs, stratum))
    levels_df = calibrate_cutoffs(
        metrics_df, labels, risk, confidence, rules
    ).selectExpr("stratum AS tested", "level")
    level = F.coalesce("level", F.lit(0))
    failed_rules = [
        F.when(rule.first_failing_level() <= level, rule.name) for rule in rules
    ]
    return (
        metrics_df.join(
            broadcast_if_small(levels_df),
            F.col("stratum").eqNullSafe(F.col("tested")),
            "left",
        )
        .withColumns(
            {"level": level, "failed_rules": F.array_compact(F.array(*failed_rules))}
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("tested")
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return doc_id, stratum, the metrics used by the rules, and base_failed. Words are split on ASCII whitespace."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(_window_hashes(words), _count_words_in_repeats),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    metrics = bind_once(
        words, lambda words: bind_once(lines, lambda lines: build_metrics(words, lines))
    )
    metrics_df = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), F.inline(F.array(metrics))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _window_hashes(words: Column) -> Column:
    last_start = F.size(words) - _REPEAT_WINDOW
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(*[words[start + i] for i in range(_REPEAT_WINDOW)]),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. Duplicates are found by sorting within the row."""

    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(by_hash, i - 1)["hash"], F.get(by_hash, i + 1)["hash"]
            )

        return F.sort_array(F.filter(by_hash, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        bind_once(
            bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered
        ),
    ).otherwise(0)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return (stratum, level, n_good, n_good_rejected, n_bad_kept, p_value, cutoffs) for strata with a certified level.

    Each stratum is tested on its own labels. Strata with too few labels to pass even with zero rejections are skipped
    and excluded from the Bonferroni correction. Every certified level satisfies the guarantee, so the one with the
    fewest misclassified documents is selected, with ties going to the level nearest the middle of the grid. Documents
    are deduplicated and count as bad if any of their labels is bad. Null labels are ignored.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie strictly between 0 and 1")
    is_rejected = F.col("fails_from") <= F.col("level")
    test_results_df, n_tests = checkpoint_and_count(
        _count_failures_by_level(metrics_df, labels, rules)
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(NUM_LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            F.sum("n_good").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("n_good")).otherwise(0)).alias(
                "n_good_rejected"
            ),
            F.sum(F.when(is_rejected, 0).otherwise(F.col("n_bad"))).alias("n_bad_kept"),
        )
        .filter(F.pow(F.lit(1 - risk), "n_good") <= 1 - confidence)
        .withColumn(
            "p_value", binomial_cdf(F.col("n_good_rejected"), F.col("n_good"), risk)
        ),
        F.col("level") == 1,
    )
    stratum_window = Window.partitionBy("stratum")
    sort_keys = (
        F.col("n_good_rejected") + F.col("n_bad_kept"),
        F.abs(F.col("level") - (NUM_LEVELS + 1) / 2),
        "level",
    )
    best_levels_df = (
        test_results_df.withColumn(
            "worst_so_far", F.max("p_value").over(stratum_window.orderBy("level"))
        )
        .filter(F.col("worst_so_far") * n_tests <= 1 - confidence)
        .withColumn("rank", F.row_number().over(stratum_window.orderBy(*sort_keys)))
        .filter("rank = 1")
        .drop("worst_so_far", "rank")
    )
    cutoffs = F.array(*[F.lit(rule.cutoffs())[F.col("level")] for rule in rules])
    return best_levels_df.withColumn(
        "cutoffs", F.map_from_arrays(F.lit([rule.name for rule in rules]), cutoffs)
    )


def _count_failures_by_level(
    metrics_df: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count good and bad documents by stratum and first failing level."""
    first_failing_level = F.array_min(
        F.array(*[rule.first_failing_level() for rule in rules])
    )
    base_passed_df = metrics_df.filter("NOT base_failed")
    candidates_df = base_passed_df.groupBy("doc_id", "stratum").agg(
        F.min(first_failing_level).alias("fails_from")
    )
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    return (
        candidates_df.join(doc_labels_df, "doc_id")
        .groupBy("stratum", "fails_from")
        .agg(
            F.expr("count_if(quality = 1) AS n_good"),
            F.expr("count_if(quality = 0) AS n_bad"),
        )
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most k successes in n trials. Sums in log space to support large n."""

    def add_term(acc: Column, successes: Column) -> Column:
        log_term = (
            acc["term"] + F.log((n - successes + 1) / successes) + math.log(p / (1 - p))
        )
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_pmf_zero = n * math.log1p(-p)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.exp(
        F.when(
            k > 0, F.aggregate(F.sequence(F.lit(1), k), initial, add_term)["total"]
        ).otherwise(log_pmf_zero)
    )
