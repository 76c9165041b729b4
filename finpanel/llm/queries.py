"""Queries that run the corpus operators with production settings on the tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has binary ``quality``
and ``toxic`` labels (1 or 0) for a subset of the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from finpanel.llm import quality_ranker
from finpanel.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from finpanel.llm.license_scan import scan_licenses
from finpanel.llm.mixing import mix_sources, compute_sampling_rates
from finpanel.llm.near_dedup import mark_near_duplicates
from finpanel.llm.packing import tokenize_and_chunk, pack_chunks
from finpanel.llm.quality_rules import apply_quality_rules
from finpanel.llm.secret_scan import KNOWN_KINDS, find_secrets
from finpanel.llm.similarity import Similarity
from finpanel.llm.tokenizing import tokenizer_path
from finpanel.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from finpanel.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(), "score", predicted, "log_ratio")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    marked = mark_near_duplicates(docs, Similarity(shingle_words=3, threshold=0.85))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. ``held_out`` labels are excluded from training."""
    labels = _read_training_labels(spark, data_dir, "quality")
    features = quality_ranker.extract_features(read_table(spark, data_dir, "documents"))
    ranker = quality_ranker.fit_ranker(
        features, quality_ranker.build_preference_pairs(labels)
    )
    reject_rate = quality_ranker.estimate_reject_rate(features, ranker, labels)
    scores = quality_ranker.score_quality(
        features, ranker, reject_rate, QUALITY_THRESHOLD
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(), "score", predicted, "strength")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base quality rules and detect outliers within each language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "squared_distance"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every match of known license text in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and add a digest of the normalized text."""
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secret spans in each document, with a digest of the known-pattern spans."""

    def count_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_spans = format_spans_sql("filter(spans, s -> s.kind != 'random')")
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_sql, KNOWN_KINDS),
        f"sha2({known_spans}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum replacing its token ids."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    """Flag the 25% of documents held out for model evaluation."""
    return expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))
