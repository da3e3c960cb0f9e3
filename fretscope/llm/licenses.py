"""Finding license notices by MinHash over sliding windows, in built-in functions only.

A notice is a small part of a document, so whole documents wouldn't resemble it. Overlapping windows do. Their MinHash
bands retrieve templates and say where each would start; then the template's shingles are counted in that passage.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fretscope.llm.columns import bind_once, sliding_windows, shingles
from fretscope.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    skew_safe_join,
)
from fretscope.operators.shaping import expand_struct
from fretscope.scratch import checkpoint


@dataclass(frozen=True)
class LshConfig:
    """Windows and bands that retrieve a copy with `percent` of a template's shingles with probability `recall`.

    Templates are indexed at every position and documents at every half window. A template is banded only if any
    such copy must contain a window with `overlap` shingles intact, wherever words were replaced. The number of bands
    follows from that window's similarity. A shorter template has windows of one shingle, which collide for certain.
    """

    percent: int = 80
    recall: float = 0.999
    shingle_words: int = 3
    window: int = 4
    rows: int = 2

    def __post_init__(self):
        has_size = self.shingle_words >= 1 and self.window >= 2 and self.rows >= 1
        if not (has_size and 0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(f"impossible settings: {self}")

    @property
    def stride(self) -> int:
        return self.window // 2

    @property
    def overlap(self) -> int:
        return max(1, self.percent * self.window // 100)

    @property
    def bands(self) -> int:
        band_collides = (self.overlap / (2 * self.window - self.overlap)) ** self.rows
        return (
            1
            if band_collides == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-band_collides))
        )

    def suits(self, n_shingles: Column) -> Column:
        """Whether the least damaged of the disjoint windows inside a copy is sure to keep `overlap` shingles."""
        n_windows = F.floor((n_shingles - self.stride + 1) / self.window)
        n_damaged = F.floor((100 - self.percent) * n_shingles / 100)
        return n_damaged < n_windows * (self.window - self.overlap + 1)


def scan_licenses(
    docs: DataFrame, templates: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """(doc_id, licenses, terms, matches) for every row of `docs`, against templates (license, terms, text).

    Words are runs of letters and digits, in lower case. A passage matches if it has `banding.percent` of a template's
    distinct shingles. `matches` (word_start, n_words, license, terms, containment) are in text order; where several
    cover one passage, however many, the best contained wins, then the longest, and full ties all stay. `licenses` and
    `terms` are their distinct values.

    Null and blank texts match nothing. Rows that share a doc_id, null included, each get the matches of their own
    text, so no group is larger than one document. A template with fewer words than a shingle is ignored, and repeated
    ones count once. Other columns are ignored, texts of any length are read whole, and no rows give no rows.
    """
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document"), "text"
    )
    templates = checkpoint(_prepare_templates(templates, banding))
    candidates = checkpoint(_find_candidates(texts, templates, banding))
    return (
        texts.select("document")
        .join(
            _resolve_overlapping_matches(
                _verify_candidates(texts, candidates, templates, banding)
            ),
            "document",
            "left",
        )
        .withColumn("matches", F.coalesce("matches", F.array()))
        .selectExpr(
            "document.doc_id",
            "sort_array(array_distinct(matches.license)) AS licenses",
            "sort_array(array_distinct(matches.terms)) AS terms",
            "matches",
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingle_strings(words: Column, banding: LshConfig) -> Column:
    steps = range(banding.shingle_words)
    return F.transform(
        shingles(words, len(steps)),
        lambda run: F.concat_ws(" ", *[run[f"w{step}"] for step in steps]),
    )


def _prepare_templates(templates: DataFrame, banding: LshConfig) -> DataFrame:
    distinct = templates.select("license", "terms", _words().alias("words")).distinct()
    return distinct.filter(F.size("words") >= banding.shingle_words).withColumns(
        {"template": F.monotonically_increasing_id(), "n_words": F.size("words")}
    )


def _compute_band_keys(
    rows: DataFrame,
    words: Column,
    carried: list[str],
    bands: Column,
    banding: LshConfig,
) -> DataFrame:
    """A row per window and band: the window's position `at`, its shingles s0, s1, ..., `band` and `key`.

    Band 0 is the window of the first shingle alone, which is its own MinHash.
    """
    names = [f"s{step}" for step in range(banding.window)]

    def shingle(step: int) -> Column:
        parts = [
            F.col(f"window.w{step + more}") for more in range(banding.shingle_words)
        ]
        return F.when(parts[-1].isNotNull(), F.xxhash64(*parts)).alias(names[step])

    def min_hash(row: int) -> Column:
        return F.least(
            *[
                F.xxhash64(F.col(name).bitwiseXOR(F.col("band") * banding.rows + row))
                for name in names
            ]
        )

    windows = sliding_windows(
        F.col("split"), banding.window + banding.shingle_words - 1
    )
    key = F.when(F.col("band") == 0, F.col("s0")).otherwise(
        F.xxhash64(*map(min_hash, range(banding.rows)))
    )
    return (
        expand_struct(rows, F.struct(words.alias("split")))
        .select(*carried, F.posexplode(windows).alias("at", "window"))
        .select(*carried, "at", *map(shingle, range(banding.window)))
        .withColumn("band", F.explode(bands))
        .withColumn("key", key)
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, banding: LshConfig
) -> DataFrame:
    """For each document with a collision, the templates, the words at which they would start, and `last_start`.

    After inserted words a copy's windows point to a later start. `last_start` is the latest within a template's length.
    """
    single = [0]
    banded = list(range(1, banding.bands + 1))
    window = F.array(*[f"s{step}" for step in range(banding.window)])
    is_full = F.col(f"s{banding.window - 1}").isNotNull()

    is_short = ~banding.suits(F.col("n_words") - banding.shingle_words + 1)
    template_bands = F.when(is_short, F.lit(single)).when(is_full, F.lit(banded))
    index = _compute_band_keys(
        templates, F.col("words"), ["template", "n_words"], template_bands, banding
    ).select(
        "key",
        "template",
        "n_words",
        F.col("at").alias("template_at"),
        window.alias("indexed"),
    )

    text_bands = F.when(
        is_full & (F.col("at") % banding.stride == 0), F.lit(single + banded)
    ).otherwise(F.lit(single))
    is_similar = (
        F.size(F.array_except(window, "indexed")) <= banding.window - banding.overlap
    )
    anchor = F.array_intersect(window, "indexed")[0]
    shift = (
        F.array_position(window, anchor) - F.array_position("indexed", anchor)
    ).cast("int")
    one_copy = Window.partitionBy("document", "template").orderBy(
        F.expr("word_start * 1000L div n_words")
    )
    return (
        _compute_band_keys(texts, _words(), ["document"], text_bands, banding)
        .join(broadcast_if_small(index), "key")
        .filter((F.col("band") == 0) | is_similar)
        .select(
            "document",
            "template",
            "n_words",
            (F.col("at") + shift - F.col("template_at")).alias("word_start"),
        )
        .distinct()
        .withColumn(
            "last_start", F.max("word_start").over(one_copy.rangeBetween(0, 998))
        )
        .groupBy("document")
        .agg(
            F.collect_list(
                F.struct("template", "n_words", "word_start", "last_start")
            ).alias("places")
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, templates: DataFrame, banding: LshConfig
) -> DataFrame:
    """The candidates whose passage, as far as their collisions reach and a quarter more, contains the template."""

    def with_passage(words: Column, place: Column) -> Column:
        slack = F.floor(place["n_words"] / 4).cast("int")
        start = F.greatest(place["word_start"] - slack, F.lit(0))
        length = place["last_start"] + place["n_words"] + slack - start
        return place.withField("passage", F.slice(words, start + 1, length))

    passages = bind_once(
        _words(),
        lambda words: F.transform("places", lambda place: with_passage(words, place)),
    )
    wanted = F.array_distinct(_shingle_strings(F.col("words"), banding)).alias("wanted")
    n_found = F.size(
        F.array_intersect("wanted", _shingle_strings(F.col("passage"), banding))
    )
    word_start = F.greatest("word_start", F.lit(0)).alias("word_start")
    match = F.struct(
        word_start,
        "n_words",
        "license",
        "terms",
        (n_found / F.size("wanted")).alias("containment"),
    )
    places = prefilter_by_keys(texts, candidates, ["document"]).join(
        candidates, "document"
    )
    known = checkpoint(templates.select("template", "license", "terms", wanted))
    keys = F.inline("places")
    judged = skew_safe_join(
        places.select("document", F.inline(passages)),
        known,
        ["template"],
        "inner",
        keys_from=candidates.select(keys),
    )
    return judged.filter(100 * n_found >= banding.percent * F.size("wanted")).select(
        "document", match.alias("match")
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """(document, matches), without each match of which a better one covers more than half.

    A sweep along the document finds the stretches of overlapping matches, and only those of a stretch are compared.
    """

    def merit(match: Column) -> Column:
        return F.array(match["containment"], match["n_words"], -match["word_start"])

    def displaces(rival: Column, match: Column) -> Column:
        end = F.least(
            *[each["word_start"] + each["n_words"] for each in (rival, match)]
        )
        covered = end - F.greatest(rival["word_start"], match["word_start"])
        return (2 * covered > match["n_words"]) & (merit(rival) > merit(match))

    along = Window.partitionBy("document").orderBy("match")
    reached = F.max(F.expr("match.word_start + match.n_words")).over(
        along.rowsBetween(Window.unboundedPreceding, -1)
    )
    standing = F.filter(
        "rivals",
        lambda match: ~F.exists("rivals", lambda rival: displaces(rival, match)),
    )
    return (
        matches.distinct()
        .withColumn("is_apart", F.col("match.word_start") >= reached)
        .withColumn("stretch", F.count_if("is_apart").over(along))
        .groupBy("document", "stretch")
        .agg(F.collect_list("match").alias("rivals"))
        .groupBy("document")
        .agg(F.sort_array(F.flatten(F.collect_list(standing))).alias("matches"))
    )
