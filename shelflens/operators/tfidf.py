"""TF-IDF at any document granularity: a book, a genre or a single review.

``tfidf = occurrences / words in the document * ln(documents / documents with the word)``, without smoothing.
Rows with a null document key form one extra document, which counts towards the IDF but is not scored.

A term count table is several times larger than its source text, so these operators avoid shuffling it: texts are
grouped by document before tokenization, and the IDF of common words is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.text import words
from shelflens.operators.joins import lookup_join, hot_cold_join
from shelflens.workspace import materialize, materialize_and_observe

Tokenizer = Callable[[Column], Column]

# Maximum size of the text collected into a single row.
POOLED_BYTES = 2 * 1024 * 1024
# Limits on the number and length of the words whose IDF is broadcast.
BROADCAST_WORDS = 1_000_000
BROADCAST_WORD_BYTES = 64

_ROW_OVERHEAD_BYTES = 16
_DOCUMENT = "_document"


def _join_on_document(
    rows: DataFrame, table: DataFrame, document_col: str, how: str
) -> DataFrame:
    """Perform a null-safe lookup join on the document key."""
    rows, table = (
        df.withColumn(_DOCUMENT, F.struct(document_col)) for df in (rows, table)
    )
    return lookup_join(rows, table.drop(document_col), _DOCUMENT, how).drop(_DOCUMENT)


def tokens(
    rows: DataFrame,
    document_col: str = "asin",
    text: str = "review_text",
    split: Tokenizer = words,
) -> DataFrame:
    """Tokenize the text into one ``(document, word)`` row per word occurrence."""
    return rows.select(document_col, F.explode(split(F.col(text))).alias("word"))


def term_counts(
    rows: DataFrame,
    document_col: str = "asin",
    text: str = "review_text",
    split: Tokenizer = words,
) -> DataFrame:
    """Compute ``(document, word, word_count)`` with a distributed aggregation that handles documents of any size."""
    return (
        tokens(rows, document_col, text, split)
        .groupBy(document_col, "word")
        .agg(F.count("*").alias("word_count"))
    )


def document_lengths(counts: DataFrame, document_col: str = "asin") -> DataFrame:
    """Return the number of words in each document as ``(document, document_count)``."""
    return counts.groupBy(document_col).agg(F.sum("word_count").alias("document_count"))


def with_lengths(
    counts: DataFrame,
    lengths: DataFrame,
    document_col: str = "asin",
    how: str = "inner",
) -> DataFrame:
    """Add each document's ``document_count`` to its term counts; ``how="left"`` keeps those without a length."""
    return _join_on_document(counts, lengths, document_col, how)


def count_terms_per_row(
    rows: DataFrame, document_col: str, word_array: Column
) -> DataFrame:
    """Compute term counts and ``document_count`` for single-row documents by run-length encoding their sorted words."""
    sorted_words = F.col("ordered")
    run_starts = F.col("starts")
    start_markers = F.transform(
        sorted_words,
        lambda word, i: F.when(word == F.get(sorted_words, i - 1), -1).otherwise(i),
    )
    run_ends = F.array_append(
        F.slice(run_starts, 2, F.size(run_starts)), F.size(sorted_words)
    )
    runs = F.arrays_zip(F.array_distinct(sorted_words), run_starts, run_ends)
    return (
        rows.select(document_col, F.sort_array(word_array).alias("ordered"))
        .withColumns(
            {
                "starts": F.array_remove(start_markers, -1),
                "document_count": F.size(sorted_words).cast("bigint"),
            }
        )
        .select(
            document_col, "document_count", F.inline(runs).alias("word", "start", "end")
        )
        # An empty document still has an end offset, which arrays_zip pads with a null word.
        .filter(F.col("word").isNotNull())
        .select(
            document_col,
            "word",
            (F.col("end") - F.col("start")).cast("bigint").alias("word_count"),
            "document_count",
        )
    )


def text_bytes(text: str = "review_text") -> Column:
    """Return the ``bytes`` aggregate: a document's size if collected into one row, including rows with null text."""
    return F.sum(F.zeroifnull(F.octet_length(text)) + _ROW_OVERHEAD_BYTES).alias(
        "bytes"
    )


def has_text(text: str = "review_text") -> Column:
    """Return the ``has_text`` aggregate: whether a document has any non-null text and so belongs to the corpus."""
    return F.bool_or(F.col(text).isNotNull()).alias("has_text")


def term_counts_with_lengths(
    rows: DataFrame,
    document_col: str = "asin",
    text: str = "review_text",
    split: Tokenizer = words,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``(document, word, word_count, document_count)`` across all rows of each document.

    A document of up to :data:`POOLED_BYTES` is collected into one row and counted there, so only its raw text is
    shuffled. Larger documents, such as a bestseller's reviews, use a distributed aggregation instead.
    Pass precomputed per-document :func:`text_bytes` as ``sizes`` to save a scan; it is evaluated once, before this
    function returns.
    """
    # Null texts yield no tokens. A null filter would be pushed down to the file parser and split each line again.
    texts = rows.select(document_col, text)
    sizes = (
        texts.groupBy(document_col).agg(text_bytes(text)) if sizes is None else sizes
    )
    large_docs, n_large_docs = materialize_and_observe(
        sizes.filter(F.col("bytes") > POOLED_BYTES).select(document_col), F.count("*")
    )

    small_doc_texts = (
        _join_on_document(texts, large_docs, document_col, "left_anti")
        if n_large_docs
        else texts
    )
    grouped_texts = (
        small_doc_texts.repartition(document_col)
        .groupBy(document_col)
        .agg(F.collect_list(text).alias("texts"))
    )
    counts = count_terms_per_row(
        grouped_texts, document_col, F.flatten(F.transform("texts", split))
    )
    if not n_large_docs:
        return counts
    large_doc_counts = materialize(
        term_counts(
            _join_on_document(texts, large_docs, document_col, "left_semi"),
            document_col,
            text,
            split,
        )
    )
    return counts.unionByName(
        with_lengths(
            large_doc_counts,
            document_lengths(large_doc_counts, document_col),
            document_col,
        )
    )


def text_lengths(
    rows: DataFrame, document_col: str = "asin", text: str = "review_text"
) -> DataFrame:
    """Compute :func:`document_lengths` directly from the text, for jobs that don't need full term counts."""
    with_text = rows.filter(F.col(text).isNotNull())
    return with_text.groupBy(document_col).agg(
        F.sum(F.size(words(text))).alias("document_count")
    )


def corpus_size(rows: DataFrame, document_col: str = "asin") -> DataFrame:
    """Return a single row with ``n_documents``, the number of distinct documents."""
    return rows.select(document_col).distinct().agg(F.count("*").alias("n_documents"))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """Return the number of documents containing each word as ``(word, doc_freq)``."""
    return counts.groupBy("word").agg(F.count("*").alias("doc_freq"))


def with_term_frequency(counts: DataFrame) -> DataFrame:
    """Add ``term_frequency`` to counts that have ``document_count``."""
    return counts.withColumn(
        "term_frequency", F.col("word_count") / F.col("document_count")
    )


def with_idf(frequencies: DataFrame, size: DataFrame | int) -> DataFrame:
    """Add ``n_documents`` and ``idf``, given ``doc_freq`` and the corpus ``size`` (an int or single-row DataFrame)."""
    n_documents = (
        size.scalar() if isinstance(size, DataFrame) else F.lit(size).cast("bigint")
    )
    with_corpus_size = frequencies.withColumn("n_documents", n_documents)
    return with_corpus_size.withColumn(
        "idf", F.ln(F.col("n_documents") / F.col("doc_freq"))
    )


def is_common_word(n_rows: int) -> Column:
    """Return whether a ``word`` is frequent and short enough to broadcast to a term count table of ``n_rows`` rows."""
    # Document frequencies sum to n_rows, so at most BROADCAST_WORDS words can reach this threshold.
    return (F.col("doc_freq") >= n_rows / BROADCAST_WORDS) & (
        F.octet_length("word") <= BROADCAST_WORD_BYTES
    )


def score_terms(
    counts: DataFrame, document_col: str = "asin", size: DataFrame | int | None = None
) -> DataFrame:
    """Compute TF-IDF for term counts that have ``document_count``, keeping all intermediate columns.

    Pass the corpus ``size``, as an int or a single-row DataFrame, to avoid computing it from the counts.
    """
    materialized_counts, n_rows = materialize_and_observe(counts, F.count("*"))
    frequencies = document_frequencies(materialized_counts)
    is_common = is_common_word(n_rows)
    scored = hot_cold_join(
        materialized_counts.dropna(subset=document_col),
        frequencies,
        "word",
        is_common,
        value="doc_freq",
    )
    scored = with_idf(
        with_term_frequency(scored),
        corpus_size(materialized_counts, document_col) if size is None else size,
    )
    return scored.withColumn("tfidf", F.col("term_frequency") * F.col("idf"))
