from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from fretscope.llm.multibyte import MultibyteIndex
from tests.llm.corpus import frame, get_executed_plan, with_conflicting_columns

COLUMNS = (
    "doc_id",
    "n",
    "form",
    "prefix_chars",
    "middle_chars",
    "prefix_bytes",
    "middle_bytes",
    "output",
)


def reference_infilling(doc_id: int | None, text: str | None, by_bytes: bool) -> tuple:
    text, digest = (
        text or "",
        sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    *split_points, fim_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in Sentinels())
        or fim_hash % 100 >= 90
    ):
        return doc_id, len(text), "plain", None, None, None, None, text
    if by_bytes:
        split_points = [
            len(
                text.encode()[: point % (len(text.encode()) + 1)].decode(
                    errors="ignore"
                )
            )
            for point in split_points
        ]
    start, end = sorted(point % (len(text) + 1) for point in split_points)
    prefix = text[:start]
    middle = text[start:end]
    suffix = text[end:]
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if order_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(text),
        form,
        start,
        end - start,
        len(prefix.encode()),
        len(middle.encode()),
        f"{context}<M>{middle}",
    )


@settings(database=None, deadline=None)
@given(
    st.text(
        st.characters(codec="utf-8")
        | st.sampled_from("a\x7f\x80\u07ff\u0800\uffff\U00010000")
    )
)
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    encoded = text.encode()
    index = MultibyteIndex(np.frombuffer(encoded, np.uint8))
    assert len(index) == sum(not character.isascii() for character in text)
    assert index.byte_of(np.arange(len(text) + 1)).tolist() == [
        len(text[:i].encode()) for i in range(len(text) + 1)
    ]
    char_offsets = [
        len(encoded[:i].decode(errors="ignore")) for i in range(len(encoded) + 1)
    ]
    assert index.character_of(np.arange(len(encoded) + 1)).tolist() == char_offsets


@pytest.mark.parametrize("by_bytes", [False, True])
def test_splits_match_string_slicing_and_round_trip(spark, by_bytes):
    rng = Random(1)
    fragments = [
        "a",
        " ",
        "\0",
        "\r\n",
        "é",
        "e\u0301",
        "木",
        "🎸",
        "<",
        "<P",
        "M>",
        ">",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for i in range(-5, 1500)
    ]
    rows += [
        (1, None),
        (None, "no id"),
        (2, "a <S> b"),
        (2**63 - 1, "ascii"),
        (3, "é🎸 ab" * 600_000),
    ]
    rows += [(4, "twin")] * 2
    docs = with_conflicting_columns(
        frame(spark, rows), "form", "n", "output", "prefix_chars", "other"
    )
    examples = fill_in_middle(docs, by_bytes=by_bytes).withColumn(
        "back", restore_original_text("output", "form")
    )
    assert (
        "Exchange" not in get_executed_plan(examples)
        and get_executed_plan(examples).count("ArrowEvalPython") == 1
    )
    actual = examples.collect()
    assert [tuple(row[name] for name in COLUMNS) for row in actual] == [
        reference_infilling(*row, by_bytes) for row in rows
    ]
    assert all(row.back == (row.text or "") and row.other == "clash" for row in actual)
    assert any(row.middle_chars == 0 for row in actual)


def test_custom_sentinels_and_rates(spark):
    sentinels = Sentinels("<|prefix|>", "<|middle|>", "<|suffix|>")
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a <P> ß' AS text")
    examples = fill_in_middle(
        docs, percent=50, spm_percent=50, sentinels=sentinels, seed=7
    )
    actual = examples.select(
        "form", restore_original_text("output", "form", sentinels)
    ).collect()
    assert {text for _, text in actual} == {"a <P> ß"}
    assert Counter(form for form, _ in actual) == pytest.approx(
        {"plain": 2000, "psm": 1000, "spm": 1000}, rel=0.1
    )


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<S>"), ("", "m", "s"), ("|p|", "<M>", "<S>"), ("ab", "bc", "x")],
)
def test_rejects_ambiguous_sentinels(spark, sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(frame(spark, []), sentinels=Sentinels(*sentinels))


def test_empty_tables_empty_batches_and_invalid_utf8(spark):
    assert fill_in_middle(frame(spark, [])).collect() == []
    assert (
        fill_in_middle(frame(spark, [(1, None), (2, "")]))
        .select("n", "output")
        .collect()
        == [(0, "")] * 2
    )
    # Synthetic invalid UTF-8: a lead byte with no continuation bytes.
    malformed_df = fill_in_middle(
        spark.sql("SELECT 1L AS doc_id, string(X'61F062') AS text")
    )
    assert malformed_df.select(
        "n", restore_original_text("output", "form")
    ).collect() == [(3, "a\ufffdb")]
