"""Catalogue serving queries: title backfill, filtering, sorting and browse pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.ratings import mean_rating, compute_rating_totals
from shelflens.functions.aggregates import latest, total
from shelflens.functions.books import (
    category_nodes,
    genres,
    in_category,
    known_price,
    main_genre,
)
from shelflens.functions.text import null_if_blank, normalize_text
from shelflens.operators.joins import lookup_join
from shelflens.operators.ranking import first_per_key, number_rows, top_k_per_group
from shelflens.workspace import materialize

DETAIL_FIELDS = ("book_title", "author_names")


def get_latest_per_asin(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``oid`` for each non-null asin."""
    return first_per_key(df.dropna(subset="asin"), "asin", [F.desc("oid")])


def newest_details(details: DataFrame) -> DataFrame:
    """Return the latest non-blank title and authors for each non-null asin, resolving each field independently."""
    fields = [
        latest(null_if_blank(F.col(name)), "oid").alias(name) for name in DETAIL_FIELDS
    ]
    return details.dropna(subset="asin").groupBy("asin").agg(*fields)


def get_genres_by_asin(books: DataFrame) -> DataFrame:
    """Return the distinct ``(asin, genre)`` pairs across all rows of each asin."""
    return books.select(
        "asin", F.explode(genres("categories")).alias("genre")
    ).distinct()


def get_main_genres(books: DataFrame) -> DataFrame:
    """Return ``(oid, asin, genre)`` using the first category path of each asin's latest row."""
    return get_latest_per_asin(
        books.select("oid", "asin", main_genre("categories").alias("genre"))
    )


def backfill_book_details(books: DataFrame, details: DataFrame) -> DataFrame:
    """Return all books with blank titles backfilled from ``details``, adding ``title_source`` and ``author_names``."""
    title = null_if_blank(F.col("title"))
    fallback_title = F.col("book_title")
    source = (
        F.when(title.isNotNull(), "books")
        .when(fallback_title.isNotNull(), "details")
        .otherwise("none")
    )
    return (
        lookup_join(books, newest_details(details), "asin", "left")
        .withColumns(
            {"title": F.coalesce(title, fallback_title), "title_source": source}
        )
        .drop("book_title")
    )


def filter_by_category(books: DataFrame, category: str) -> DataFrame:
    """Return books that have ``category`` at any level of any category path."""
    return books.filter(in_category("categories", category))


def filter_by_rating(
    books: DataFrame, reviews: DataFrame, min_rating: float, max_rating: float
) -> DataFrame:
    """Return books whose mean rating is within the inclusive range, adding ``n_ratings`` and ``mean_rating``."""
    ratings_in_range = compute_rating_totals(reviews).filter(
        F.col("mean_rating").between(min_rating, max_rating)
    )
    return lookup_join(
        books, ratings_in_range.select("asin", "n_ratings", "mean_rating"), "asin"
    )


def sort_by_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank all books by review count, then mean rating, both descending."""
    review_stats = compute_rating_totals(reviews).select(
        "asin", "n_reviews", "mean_rating"
    )
    book_stats = lookup_join(
        books.select("oid", "asin"), review_stats, "asin", "left"
    ).fillna(0, "n_reviews")
    return number_rows(
        book_stats,
        [F.desc("n_reviews"), F.desc("mean_rating"), F.asc_nulls_last("asin"), "oid"],
    )


def sort_by_genre(books: DataFrame) -> DataFrame:
    """Assign row numbers to the catalogue in genre order, with one row per book and genre."""
    book_genres = books.select(
        "oid", F.explode(genres("categories")).alias("genre"), "asin", "title"
    )
    return number_rows(book_genres, ["genre", F.asc_nulls_last("asin"), "oid"])


def get_top_books_per_genre(
    books: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    k: int = 20,
    min_rating: float = 4.0,
) -> DataFrame:
    """Return each genre's ``k`` most reviewed books rated at least ``min_rating``, with their display columns."""
    latest_books = get_latest_per_asin(
        books.select("oid", "asin", "title", genres("categories").alias("genres"))
    )
    well_rated = compute_rating_totals(reviews).filter(
        F.col("mean_rating") >= min_rating
    )
    candidates = lookup_join(latest_books, well_rated, "asin").withColumn(
        "genre", F.explode("genres")
    )
    top_books = top_k_per_group(
        candidates, "genre", [F.desc("n_reviews"), F.desc("mean_rating"), "asin"], k
    )
    return backfill_book_details(top_books, details).select(
        "genre", "place", "asin", "title", "author_names", "n_reviews", "mean_rating"
    )


def build_category_rollup(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate book count, review count, mean rating and mean price for each node of the category tree."""
    latest_books = get_latest_per_asin(
        books.select("oid", "asin", "price", "categories")
    )
    return (
        lookup_join(latest_books, compute_rating_totals(reviews), "asin", "left")
        .select("*", F.inline(category_nodes("categories")))
        .groupBy("node_path", "depth")
        .agg(
            F.count("*").alias("n_books"),
            total("n_reviews").alias("n_reviews"),
            mean_rating(),
            F.avg(known_price(F.col("price"))).alias("mean_price"),
        )
    )


def find_duplicate_editions(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return asins that share a normalized title and authors, with the total review count across those editions."""
    work_keys = list(DETAIL_FIELDS)
    normalized = details.withColumns({name: normalize_text(name) for name in work_keys})
    complete = normalized.filter(
        (F.col("book_title") != "") & (F.col("author_names") != "")
    )
    review_counts = compute_rating_totals(reviews).select("asin", "n_reviews")
    editions = materialize(
        lookup_join(get_latest_per_asin(complete), review_counts, "asin", "left")
    )
    works = (
        editions.groupBy(*work_keys)
        .agg(
            F.min("asin").alias("work_asin"),
            F.count("*").alias("n_editions"),
            total("n_reviews").alias("work_reviews"),
        )
        .filter(F.col("n_editions") > 1)
    )
    return lookup_join(editions, works, work_keys).select(
        "asin", "work_asin", "n_editions", "work_reviews"
    )
