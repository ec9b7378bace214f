"""Queries on review text, including each stage of TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import words
from shelflens.functions import text
from shelflens.jobs.analysis import export_tfidf_scores
from shelflens.jobs.term_index import TermIndex
from shelflens.operators import tfidf
from shelflens.sources.store import create_scratch_store
from shelflens.sources.tables import read_repartitioned, read_table, read_tables
from shelflens.workspace import scratch_path


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into an array of words."""
    return read_repartitioned(spark, data_dir, "reviews").select(
        "id", text.words("review_text").alias("words")
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its book's ASIN."""
    return tfidf.tokens(read_repartitioned(spark, data_dir, "reviews"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all reviews."""
    return words.compute_word_counts(read_repartitioned(spark, data_dir, "reviews"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each book's reviews."""
    return tfidf.term_counts(read_repartitioned(spark, data_dir, "reviews"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency as each word's count divided by its book's total token count."""
    return tfidf.with_term_frequency(
        tfidf.term_counts_with_lengths(read_table(spark, data_dir, "reviews"))
    )


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books that have non-null review text."""
    return tfidf.corpus_size(
        read_table(spark, data_dir, "reviews").dropna(subset="review_text")
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books whose reviews contain each word."""
    return tfidf.document_frequencies(term_counts(spark, data_dir))


def word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with document frequency, corpus size and IDF."""
    return words.vocabulary(read_table(spark, data_dir, "reviews"))


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join term frequencies to IDF values, keeping every component of the TF-IDF score."""
    return tfidf.score_terms(
        tfidf.term_counts_with_lengths(read_table(spark, data_dir, "reviews"))
    )


def book_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each (book, word) pair without exporting it."""
    return words.compute_book_tfidf(read_table(spark, data_dir, "reviews"))


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export TF-IDF for each (book, word) pair to CSV and return the exported scores."""
    return export_tfidf_scores(
        read_table(spark, data_dir, "reviews"), scratch_path(spark, "scores")
    )


def compressed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export TF-IDF for each (book, word) pair to gzipped CSV and return the exported scores."""
    return export_tfidf_scores(
        read_table(spark, data_dir, "reviews"), scratch_path(spark, "scores"), "gzip"
    )


def tfidf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge submitted reviews into the stored word counts and return the updated TF-IDF scores."""
    index = TermIndex(create_scratch_store(spark))
    index.build(read_table(spark, data_dir, "reviews"))
    index.add_submissions(
        *read_tables(spark, data_dir, "review_submissions", "books"),
        batch="submissions",
    )
    return index.scores()


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF with each review as its own document."""
    return words.compute_review_tfidf(read_repartitioned(spark, data_dir, "reviews"))


def top_term_counts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent (book, word) pairs."""
    return words.get_top_term_counts(read_table(spark, data_dir, "reviews"), k)


def top_idf(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` (word, book) pairs with the highest IDF."""
    return words.get_top_idf_terms(read_table(spark, data_dir, "reviews"), k)


def lowest_tfidf(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` (book, word) pairs with the lowest TF-IDF."""
    return words.rank_scores(book_scores(spark, data_dir), k)


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each book's top ``k`` keywords by TF-IDF."""
    return words.extract_book_keywords(book_scores(spark, data_dir), k)


def genre_keywords(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return each genre's top ``k`` keywords by TF-IDF."""
    return words.extract_genre_keywords(
        read_table(spark, data_dir, "books"),
        read_repartitioned(spark, data_dir, "reviews"),
        k,
    )


def rating_word_contrast(
    spark: SparkSession, data_dir: str, min_reviews: int = 20
) -> DataFrame:
    """Compute each word's polarity from its frequency in positive versus negative reviews."""
    return words.compute_word_polarity(
        read_repartitioned(spark, data_dir, "reviews"), min_reviews
    )


def review_phrases(
    spark: SparkSession, data_dir: str, min_pairs: int = 10
) -> DataFrame:
    """Return bigrams with their lift, the ratio of observed to expected frequency."""
    return words.phrases(read_table(spark, data_dir, "reviews"), min_pairs)
