"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm import (
    decontamination,
    interpolated_lm,
    language_id,
    packing,
    quality,
    simhash,
    suffix_dedup,
    tokenization,
    toxicity,
    url_filter,
    warc,
)
from shelflens.llm.tables import in_fold, read_corpus_table
from shelflens.workspace import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3

# Each rule is (action, domain, path prefix). A domain also matches its subdomains.
URL_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)

PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "match_length"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out one of five folds from training."""
    return interpolated_lm.score_documents(
        read_corpus_table(spark, data_dir, "documents"), trains=~in_fold(1, 5)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives, storing duplicate payloads as revisit records."""
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(docs, benchmark).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each repeated 200-byte substring and return per-document removal statistics."""
    deduplicated = suffix_dedup.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`URL_RULES`, falling back to rules mined from their results."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces for packing, with token id checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenization.tokenize_into_pieces(
        docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    pieces = build_token_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")
    return packing.place_pieces(pieces, SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of four folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the length and repetition checks and that the label model classifies as good."""
    scored = quality.score_quality(read_corpus_table(spark, data_dir, "documents"))
    fails_base_checks = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_kept = ~fails_base_checks & F.col("is_good")
    return scored.select(
        "doc_id",
        *count_columns,
        fails_base_checks.alias("base_failed"),
        is_kept.alias("kept"),
        "probability",
    )
