"""Queries that run each operator on its full input table, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fretscope.llm.chat_trees import build_chat_trees, decode_conversations
from fretscope.llm.clustering import cluster_vectors
from fretscope.llm.decontamination import find_contamination
from fretscope.llm.infilling import fill_in_middle, restore_original_text
from fretscope.llm.jaccard_join import jaccard_join
from fretscope.llm.language import fit_language_model, identify_languages
from fretscope.llm.license_templates import load_common_templates
from fretscope.llm.licenses import scan_licenses
from fretscope.llm.main_text import extract_main_text, fit_block_crf
from fretscope.llm.mixing import assign_cyclic_weights, plan_mix
from fretscope.llm.packing import pack_documents
from fretscope.llm.page_examples import build_labelled_pages
from fretscope.llm.personal_data import find_personal_data, fit_tagger
from fretscope.llm.personal_examples import generate_pii_examples
from fretscope.llm.personal_patterns import PATTERN_KINDS
from fretscope.llm.quality import evaluate_quality
from fretscope.llm.tokenizing import resolve_vocabulary_path
from fretscope.llm.url_filter import apply_url_rules
from fretscope.operators.shaping import repartition_if_small
from fretscope.sources.tables import create_small_df

PACKING_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document and their positions."""
    return scan_licenses(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents")),
        load_common_templates(spark),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match count per pattern, a digest of the matches, and all spans as kind:start:end."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_personal_data(
        repartition_if_small(docs), fit_tagger(generate_pii_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule in URL_RULES and its verdict for each page. Unmatched URLs are allowed."""
    rules = create_small_df(
        spark, URL_RULES, StructType.fromDDL("verdict string, host string, path string")
    )
    verdicts_df = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        repartition_if_small(pages), fit_block_crf(build_labelled_pages(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of the item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    digest = "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256"
    summary_df = contamination.with_items("bigint(size(item_ids)) AS n_items", digest)
    return summary_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "n_hit > 0 AS contaminated",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Return sizes and digests of each conversation's turns and loss text, decoded from the prefix trees."""
    vocabulary_path = resolve_vocabulary_path(CHAT_VOCABULARY)
    return decode_conversations(
        build_chat_trees(conversations, vocabulary_path), vocabulary_path
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes cutoffs calibrated per language on the labels."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    quality_df = evaluate_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "level", failed_rules
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(repartition_if_small(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    sequences = pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), by_word=True
    )

    def with_checksum(piece: Column) -> Column:
        token_ids = F.substring(
            "ids",
            (4 * piece["offset"] + 1).cast("int"),
            (4 * piece["length"]).cast("int"),
        )
        return piece.withField("ids_crc32", F.crc32(token_ids))

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count allocated to each document in a corpus-sized mix, cycling SOURCE_WEIGHTS over sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocations_df = plan_mix(
        repartition_if_small(docs),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        max_epochs=3,
    ).allotments()
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's k-means cluster (k=16, 3 iterations), with the inertias and a centroid digest."""
    clustering = cluster_vectors(
        repartition_if_small(read_corpus_table(spark, data_dir, "embeddings")),
        16,
        dimensions=64,
        rounds=3,
    )
    clusters_df = clustering.clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS long) AS cluster_inertia",
        "try_cast(sum(inertia) OVER () AS long) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    assignments_df = clustering.assignments.join(F.broadcast(clusters_df), "cluster")
    return assignments_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and of the restored text."""
    return fill_in_middle(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text("output", "form"), 256).alias("restored_sha256"),
    )
