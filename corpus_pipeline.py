"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last
preserves its input columns. No stage truncates long texts, and all return an empty result for empty input.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretscope.llm.decontamination import find_contamination
from fretscope.llm.jaccard_join import jaccard_join, deduplicate_by_doc_id
from fretscope.llm.language import UNDETERMINED, fit_language_model, identify_languages
from fretscope.llm.packing import pack_documents
from fretscope.llm.personal_data import find_personal_data, fit_tagger
from fretscope.llm.personal_examples import generate_pii_examples
from fretscope.llm.queries import PACKING_VOCABULARY, read_corpus_table
from fretscope.llm.tokenizing import resolve_vocabulary_path
from fretscope.llm.worker_memory import release_freed_memory, use_small_batches
from fretscope.operators.joins import broadcast_if_small
from fretscope.scratch import run_checkpointed_stages

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped, a null `lang` is filled with the prediction, and doc_id is
    ignored. If there are no labelled texts to train on, log a warning and keep every document that contains a letter.
    """
    use_small_batches(spark)
    model = fit_language_model(docs)
    release_freed_memory()
    if not model.families:
        logger.warning(
            "no document has a lang to learn from, so none is dropped for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_pack_row_struct(docs), model)
    confident_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return confident_df.select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of near duplicates.

    Rows that share a doc_id are deduplicated to the one whose text sorts last. Rows with a null doc_id can't be
    compared and are kept. Null and blank texts never match another document, so they are kept too.
    """
    use_small_batches(spark)
    return _exclude_documents(
        deduplicate_by_doc_id(docs), jaccard_join(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, along with all rows that have the same doc_id.

    Null doc_ids are treated as a single key. Null and blank texts never match, and an empty benchmark drops nothing.
    """
    use_small_batches(spark)
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.documents.filter("n_hit > 0"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`.

    All rows are kept regardless of doc_id. Rows without PII, including null and empty texts, are unchanged.
    """
    use_small_batches(spark)
    tagger = fit_tagger(generate_pii_examples(docs))
    release_freed_memory()
    tagged_df = find_personal_data(_pack_row_struct(docs), tagger)
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return tagged_df.select(redacted_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 tokens.

    A null or empty text produces only the end token. Duplicate rows and rows with a null doc_id are packed as usual.
    """
    use_small_batches(spark)
    return pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), by_word=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed to the shared directory and deleted once the next output has been written.
    """
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_checkpointed_stages(
        read_corpus_table(spark, sf_dir, "documents"), stages
    )


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so columns added by an operator can't overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return docs.join(
        excluded_ids_df,
        docs["doc_id"].eqNullSafe(excluded_ids_df["doc_id"]),
        "left_anti",
    )
