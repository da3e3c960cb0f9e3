"""Source mixing to target weights with hash-based sampling. Thresholds come from histograms, so no documents are sorted.

Each document gets a deterministic hash of its content (`draw`). A source's target splits into whole epochs and a
remainder, which is filled by the documents whose hash is below a threshold. To find the threshold, word counts are
summed by source and hash prefix. Only the bucket where the running total reaches the remainder is refined, using the
next bits of the hash, until it holds a single document.

Hashes don't depend on the budget, so samples are nested: a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretscope.operators.joins import skew_safe_join
from fretscope.operators.ordering import number_in_order
from fretscope.scratch import checkpoint, checkpoint_and_count

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a corpus. `quotas` holds the target, whole epochs and threshold per source and budget."""

    measured: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allotments(self, budget: float = 1.0) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, copies, taken) for every row, including unsampled ones."""
        return self._with_copies(self.measured, budget).selectExpr(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "copies",
            "size * copies AS taken",
        )

    def documents(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed corpus: each row of the planned `docs` once per sampled copy, with a 0-based `epoch`."""
        rows = self._with_copies(
            docs.select(
                _source_join_key(), _sample_hash(self.seed), F.struct("*").alias("row")
            ),
            budget,
        )
        copies = rows.filter("copies > 0").select(
            "row", F.expr("explode(sequence(0L, copies - 1)) AS epoch")
        )
        return copies.select(
            F.col("row").withField("epoch", F.col("epoch")).alias("row")
        ).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        joined = skew_safe_join(
            rows, self.quotas.filter(F.col("budget") == budget), ["origin"], "inner"
        )
        return joined.withColumn("copies", F.expr("epochs + int(draw < threshold)"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 1,
    bucket_bits: int = 12,
) -> MixPlan:
    """Plan how many times to sample each row of `docs` (doc_id, text, source) to match `weights` (source, weight).

    Sizes are counts of words delimited by ASCII whitespace. Each budget is a multiple of the corpus size and is split
    across sources by weight. Targets are capped at `max_epochs` times the source size; the excess is redistributed,
    and any budget that no source can absorb is left unused. Documents are never split, so a source misses its target
    by at most half the size of the document at its threshold. `bucket_bits` trades histogram size against the number
    of passes and does not affect the result.

    A null text has zero words, and a null source is treated like any other. Multiple weights for a source are summed,
    and a source without a positive, finite weight is not sampled. Duplicate rows all count, but they share a hash and
    so are included or excluded together. Null doc_ids are allowed, texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs < 1 or not 1 <= bucket_bits <= 16:
        raise ValueError(
            "a mix needs budgets of at least 0, at least one epoch, and 1 to 16 bits per histogram"
        )
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_stats = checkpoint(
        docs.select(
            "doc_id", _source_join_key(), word_count.alias("size"), _sample_hash(seed)
        )
    )

    weight = F.col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_join_key())
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(
        source_sizes.join(valid_weights, "origin", "left").fillna({"weight": 0})
    )

    targets = _allocate_targets(sources, budgets, max_epochs)
    targets = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "origin", "budget", "target - epochs * source_size AS wanted"
    ).filter("wanted > 0")
    quotas = targets.join(
        _find_sampling_thresholds(doc_stats, remainders, bucket_bits),
        ["origin", "budget"],
        "left",
    )
    return MixPlan(
        doc_stats, checkpoint(quotas.fillna({"threshold": 0})), budgets, seed
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to the sources in code point order, nulls last."""
    ranked = number_in_order(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank", after=-1
    )
    return ranked.select(
        "source",
        F.lit(list(cycle))[(F.col("rank") % len(cycle)).cast("int")].alias("weight"),
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Add `budget` and `target`, capping sources and redistributing the excess until no more exceed their cap."""
    weight = F.col("weight")
    cap = (max_epochs * F.col("source_size")).cast("double")

    def compute_target(budget: float) -> Column:
        share, prev_n_capped = F.lit(0.0), -1
        while True:
            is_capped = share > cap
            sums = (
                F.sum("source_size"),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, weight)),
            )
            n_capped, total_size, capped_size, uncapped_weight = sources.agg(
                F.count_if(is_capped), *sums
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return F.struct(
                    F.lit(budget).alias("budget"), F.least(share, cap).alias("target")
                )
            share = weight * (budget * total_size - capped_size) / uncapped_weight
            prev_n_capped = n_capped

    return sources.select("*", F.inline(F.array(*map(compute_target, budgets))))


def _find_sampling_thresholds(
    doc_stats: DataFrame, remainders: DataFrame, bucket_bits: int
) -> DataFrame:
    """For each remainder (origin, budget, wanted), find the hash `threshold` that samples closest to `wanted` words."""
    rows = doc_stats.filter("size > 0").drop("doc_id")
    boundaries = remainders.withColumn("bucket", F.lit(0).cast("long"))
    cumulative_window = Window.partitionBy("origin", "budget").orderBy("finer")
    shift = _SAMPLE_HASH_BITS
    while True:
        bucket = F.shiftright("draw", shift).alias("bucket")
        shift = max(shift - bucket_bits, 0)
        histogram = rows.groupBy(
            "origin", bucket, F.shiftright("draw", shift).alias("finer")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
        refined_boundaries = (
            histogram.join(
                boundaries.select("origin", "bucket", "budget", "wanted"),
                ["origin", "bucket"],
            )
            .withColumn(
                "wanted",
                F.col("wanted")
                - (F.sum("words").over(cumulative_window) - F.col("words")),
            )
            .filter("wanted > 0 AND wanted <= words")
            .selectExpr(
                "origin",
                "finer AS bucket",
                "budget",
                "wanted",
                "words",
                "least",
                "greatest",
            )
        )
        boundaries, n_unresolved = checkpoint_and_count(
            refined_boundaries, F.col("least") < F.col("greatest")
        )
        if not n_unresolved:
            return boundaries.selectExpr(
                "origin", "budget", "least + int(2 * wanted >= words) AS threshold"
            )
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        rows = checkpoint(
            rows.join(boundaries, ["origin", "bucket"], "left_semi").drop("bucket")
        )
