"""Queries that search, filter, sort and validate the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import audit, catalog, pages, search
from shelflens.sources.tables import read_repartitioned, read_table, read_tables


def search_by_title(
    spark: SparkSession, data_dir: str, search_term: str = "night"
) -> DataFrame:
    """Return books whose original or backfilled title contains ``search_term``."""
    books, details = read_tables(spark, data_dir, "books", "book_details")
    return search.search_by_title(books, details, search_term).select(
        "oid", "asin", "title"
    )


def search_by_author(
    spark: SparkSession, data_dir: str, search_term: str = "vel"
) -> DataFrame:
    """Return books whose author names contain ``search_term``."""
    books, details = read_tables(spark, data_dir, "books", "book_details")
    return search.search_by_author(books, details, search_term).select(
        "oid", "asin", "title", "author_names"
    )


def search_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged searches against the catalogue to show which ones return no results."""
    return search.replay_searches(
        *read_tables(spark, data_dir, "request_logs", "books", "book_details")
    )


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue spelling for each out-of-vocabulary word in the logged searches."""
    return search.suggest_corrections(
        *read_tables(spark, data_dir, "request_logs", "books", "book_details")
    )


def ranked_review_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` books for each logged title search, ranked by review text relevance."""
    queries = search.extract_title_queries(read_table(spark, data_dir, "request_logs"))
    return search.rank_books(queries, read_repartitioned(spark, data_dir, "reviews"), k)


def filter_by_category(
    spark: SparkSession, data_dir: str, category: str = "Mystery"
) -> DataFrame:
    """Return books in the given category."""
    books = read_table(spark, data_dir, "books")
    return catalog.filter_by_category(books, category).select(
        "oid", "asin", "title", "price"
    )


def filter_by_rating(
    spark: SparkSession, data_dir: str, min_rating: float = 4.0, max_rating: float = 5.0
) -> DataFrame:
    """Return books whose mean rating is between ``min_rating`` and ``max_rating``."""
    books, reviews = read_tables(spark, data_dir, "books", "reviews")
    return catalog.filter_by_rating(
        books.select("oid", "asin", "title"), reviews, min_rating, max_rating
    )


def sort_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalogue by review count, then mean rating."""
    return catalog.sort_by_reviews(*read_tables(spark, data_dir, "books", "reviews"))


def sort_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full catalogue by genre."""
    return catalog.sort_by_genre(read_table(spark, data_dir, "books"))


def genre_shelves(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each genre's top ``k`` highly rated books by review count, for the browse pages."""
    return catalog.get_top_books_per_genre(
        *read_tables(spark, data_dir, "books", "book_details", "reviews"), k=k
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate book count, review count, mean rating and mean price for each node of the category tree."""
    return catalog.build_category_rollup(
        *read_tables(spark, data_dir, "books", "reviews")
    )


def duplicate_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books listed under multiple ASINs."""
    return catalog.find_duplicate_editions(
        *read_tables(spark, data_dir, "book_details", "reviews")
    )


def missing_details_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books whose title or authors still need to be fetched."""
    return pages.build_fetch_queue(
        *read_tables(spark, data_dir, "books", "book_details", "book_pages", "reviews")
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source tables for referential integrity violations, duplicates and invalid values."""
    return audit.run_data_quality_checks(
        *read_tables(spark, data_dir, "reviews", "books", "book_details")
    )


def double_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews reposted under a new ID, which are double-counted in every report."""
    return audit.find_duplicate_reviews(read_table(spark, data_dir, "reviews"))


def misfiled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped review ASINs that fail to join to their book, along with the correct catalogue ASIN."""
    return audit.find_mismatched_asins(
        *read_tables(spark, data_dir, "books", "reviews")
    )


def preview_reviews(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Preview the schema and first ``k`` rows of the reviews table."""
    return audit.preview_table(read_table(spark, data_dir, "reviews"), "id", k)
