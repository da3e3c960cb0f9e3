import re
from random import Random

import corpus_pipeline
from fretscope import scratch
from fretscope.llm import queries
from fretscope.llm.personal_patterns import find_pattern_spans
from fretscope.scratch import checkpoint
from tests.llm.corpus import (
    frame,
    random_words,
    reference_contamination,
    reference_jaccard_join,
    stored,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean_text = stored(data_dir, "documents", "text")[0][0]
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "s", 0),
        (-3, "1 2 3", "en", "s", 5),
    ]
    edge_case_rows += [(-4, clean_text, None, None, None)] * 2
    docs = queries.read_corpus_table(spark, data_dir, "documents").union(
        frame(spark, edge_case_rows, DOCUMENTS_SCHEMA)
    )
    stage_dfs = [
        with_conflicting_columns(docs, "score", "spans", "row", "component_id")
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-2].select("score", "spans", "row").distinct().collect() == [
        ("clash",) * 3
    ]
    raw, language_filtered, deduplicated, decontaminated, redacted = (
        [(r.doc_id, r.text) for r in df.collect()] for df in stage_dfs[:-1]
    )

    assert not {-1, -2, -3} & dict(language_filtered).keys() and len(
        language_filtered
    ) >= 0.99 * len(raw)
    assert sorted(doc_id for doc_id, _ in deduplicated) == sorted(
        {row[2] for row in reference_jaccard_join(list(set(language_filtered)))}
    )
    contamination = reference_contamination(
        deduplicated, stored(data_dir, "benchmark", "item_id", "text")
    )
    assert (
        dict(decontaminated).keys()
        == {
            doc_id for doc_id, _, hit_positions, _ in contamination if not hit_positions
        }
        == dict(redacted).keys()
    )
    assert len(raw) > len(language_filtered) > len(deduplicated) > len(decontaminated)

    changed_rows = set(decontaminated) - set(redacted)
    assert changed_rows and all(re.search("[0-9]", text) for _, text in changed_rows)
    assert not any(find_pattern_spans(text) for _, text in redacted)
    assert stage_dfs[-2].filter("n_chars != length(text) OR lang IS NULL").isEmpty()
    assert {
        piece.doc_id for row in stage_dfs[-1].collect() for piece in row.pieces
    } == dict(redacted).keys()


def test_each_stage_handles_null_ids_null_text_and_long_text(spark, data_dir):
    long_text = " ".join(random_words(Random(1), 200_000))
    rows = [
        (None, "plain words without any id", "en"),
        (1, None, "en"),
        (2, "", None),
        (3, long_text, "en"),
    ]
    docs = frame(spark, [(*row, "s", None) for row in rows], DOCUMENTS_SCHEMA)
    language_output, *filter_outputs, packing_output = (
        stage(spark, docs, data_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert {row[:3] for row in language_output} == {rows[0], rows[3]}
    assert all({row[:3] for row in output} == set(rows) for output in filter_outputs)
    assert {piece.doc_id for row in packing_output for piece in row.pieces} == {
        None,
        1,
        2,
        3,
    }


def test_corpus_without_language_labels_is_retained_with_warning(
    spark, data_dir, caplog
):
    docs = frame(spark, [(1, "some words", None), (2, "123", None)], DOCUMENTS_SCHEMA)
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, data_dir).collect()
    ] == [1]
    assert "lang to learn from" in caplog.text


def test_empty_tables(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_cleans_up_intermediate_checkpoints(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").select("pieces").collect()
    assert len(list(tmp_path.iterdir())) == 1
