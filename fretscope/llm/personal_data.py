"""Detect and redact personal data (PII), using regexes for fixed formats and a skip-chain CRF for the rest."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fretscope.llm.arrays import chunk_slices, run_offsets
from fretscope.llm.fitting import bounded_sample
from fretscope.llm.mention_graph import APART, Mentions, Tokens
from fretscope.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from fretscope.llm.skip_chain import SkipChainCRF
from fretscope.llm.worker_memory import get_stage_cache
from fretscope.shipping import ship_package

LABELS = ("other", "name", "address", "secret", "phone", "card")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_CHUNK_BYTES = _SLICE_CHARS = 1 << 18
_CONTEXT_CHARS = 1000
_TOKEN_BOUNDARY_PATTERN = re.compile(r"\W|\Z")


def find_personal_data(docs: DataFrame, tagger: SkipChainCRF) -> DataFrame:
    """Add `spans` (kind, start, end, by_pattern) and `redacted`, the text with each span replaced by its [KIND].

    Offsets are in code points, end exclusive, and spans are sorted by start. Regexes detect the email, ip, card and
    phone kinds; these spans may overlap. The tagger adds names, addresses, secrets, and any phone and card numbers
    the regexes missed. A value detected after a cue word is also detected where it recurs in that text without one.

    Null or empty text has no spans and is left unchanged. Duplicate rows get identical results, long texts are never
    truncated, existing `spans` and `redacted` columns are overwritten, and empty input gives empty output.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(sc)
    broadcast_tagger = sc.broadcast(tagger)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        get_stage_cache()
        results = []
        for row_slice in chunk_slices(texts, _CHUNK_BYTES):
            chunk = texts[row_slice].fill_null("").to_pylist()
            for text, spans in zip(chunk, tag(chunk, broadcast_tagger.value)):
                results.append((spans, _redact_spans(text, spans) if spans else None))
        return pa.array(results, _RESULT_TYPE)

    # Marked as non-deterministic only to stop Spark from inlining the UDF call into every use of its result.
    tagged = docs.withColumn(
        "spans", detect_pii.asNondeterministic()(F.col("text").cast("string"))
    )
    return tagged.withColumns(
        {
            "redacted": F.coalesce("spans.redacted", "text"),
            "spans": F.col("spans.spans"),
        }
    )


def fit_tagger(
    labelled: DataFrame, max_documents: int = 1000, max_chars: int = 2_000_000
) -> SkipChainCRF:
    """Train the tagger on (text, spans) rows, where each span is (kind, start, end).

    Uses at most `max_documents` rows and `max_chars` characters in total. Null spans are treated as empty.
    `personal_examples.generate_pii_examples` generates training rows for an unlabelled corpus.
    """
    sample = bounded_sample(
        labelled.select("text", "spans").dropna(subset="text"),
        "text",
        max_documents,
        max_chars,
    )
    tokens, mentions = _extract_mentions(
        [row.text for row in sample], [find_pattern_spans(row.text) for row in sample]
    )
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or []]
        for row in sample
    ]
    labels = tokens.covered_by(
        spans, {kind: label for label, kind in enumerate(LABELS)}
    )
    token_indices = np.searchsorted(
        tokens.starts, tokens.offsets[mentions.text] + mentions.start
    )
    return SkipChainCRF.fit(mentions.graph(), labels[token_indices], len(LABELS))


def tag(
    texts: Sequence[str], tagger: SkipChainCRF
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans for each text.

    A token gets a label only if its marginal probability exceeds 0.5. Adjacent tokens with the same label are merged
    into one span.
    """
    by_pattern = [find_pattern_spans(text) for text in texts]
    mentions = Mentions(
        *(
            np.concatenate(parts, axis=-1)
            for parts in zip(*_score_mentions(texts, by_pattern, tagger))
        )
    )
    labels = (tagger.marginals(mentions.graph()) > 0.5).argmax(axis=0)
    gaps = mentions.start - np.roll(mentions.end, 1)
    is_boundary = (mentions.tie == APART) | (
        gaps > np.where(labels == LABELS.index("phone"), len(") "), 1)
    )
    runs = run_offsets(labels, np.cumsum(is_boundary))
    is_labelled = labels[runs[:-1]] > 0
    spans = [[(*span, True) for span in text_spans] for text_spans in by_pattern]
    for first, last in zip(runs[:-1][is_labelled], runs[1:][is_labelled] - 1):
        span = (
            LABELS[labels[first]],
            int(mentions.start[first]),
            int(mentions.end[last]),
            False,
        )
        spans[mentions.text[first]].append(span)
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _score_mentions(
    texts: Sequence[str], by_pattern: list[list[Span]], tagger: SkipChainCRF
) -> Iterator[Mentions]:
    """Yield scored mentions. A long text is processed in overlapping slices but still forms a single graph."""

    def score_batch(texts: Sequence[str], by_pattern: Sequence[list[Span]]) -> Mentions:
        _, mentions = _extract_mentions(texts, by_pattern)
        return mentions._replace(evidence=tagger.scores(mentions.evidence))

    short_indices = np.flatnonzero([len(text) <= _SLICE_CHARS for text in texts])
    short_mentions = score_batch(
        [texts[i] for i in short_indices], [by_pattern[i] for i in short_indices]
    )
    yield short_mentions._replace(text=short_indices[short_mentions.text])
    for i in np.setdiff1d(np.arange(len(texts)), short_indices):
        text, start = texts[i], 0
        while start < len(text):
            offset = max(0, start - _CONTEXT_CHARS)
            end = _TOKEN_BOUNDARY_PATTERN.search(text, start + _SLICE_CHARS).start()
            window = text[offset : end + _CONTEXT_CHARS]
            scored = score_batch([window], [find_pattern_spans(window)])
            in_slice = scored.take(
                (start <= scored.start + offset) & (scored.start + offset < end)
            )
            yield in_slice._replace(
                text=in_slice.text + i,
                start=in_slice.start + offset,
                end=in_slice.end + offset,
            )
            start = end


def _extract_mentions(
    texts: Sequence[str], by_pattern: Sequence[list[Span]]
) -> tuple[Tokens, Mentions]:
    tokens = Tokens(texts)
    return tokens, Mentions.of(
        tokens, tokens.covered_by(by_pattern, dict.fromkeys(PATTERN_KINDS, 1)) > 0
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace each span with a [KIND] placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
