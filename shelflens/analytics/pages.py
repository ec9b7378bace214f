"""Extract titles and authors missing from the catalogue, using externally fetched product pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.catalog import DETAIL_FIELDS
from shelflens.functions import html
from shelflens.functions.aggregates import latest
from shelflens.functions.text import null_if_blank

PARSED = "parsed"


def extract_details(
    pages: DataFrame,
    title_pattern: str = html.TITLE_PATTERN,
    author_pattern: str = html.AUTHOR_PATTERN,
) -> DataFrame:
    """Parse each page's response into ``book_title``, ``author_names`` and a ``status``.

    The status is ``failed`` if there is no HTTP 200 response body, ``no_details`` if neither field is found, and
    ``parsed`` otherwise. Each pattern is a regular expression whose first group captures the text.
    """
    body = F.when(F.col("http_status") == 200, F.col("html"))
    status = (
        F.when(F.col("failed"), "failed")
        .when(F.coalesce(*DETAIL_FIELDS).isNull(), "no_details")
        .otherwise(PARSED)
    )
    return pages.select(
        "page_id",
        "asin",
        "fetched_at",
        body.isNull().alias("failed"),
        html.extract_first_text(body, title_pattern).alias("book_title"),
        html.extract_joined_texts(body, author_pattern).alias("author_names"),
    ).select("page_id", "asin", "fetched_at", status.alias("status"), *DETAIL_FIELDS)


def get_latest_details(extracted: DataFrame) -> DataFrame:
    """Return the latest non-null value of each detail field for every asin with a parsed page."""
    fields = [
        latest(F.col(name), "fetched_at", "page_id").alias(name)
        for name in DETAIL_FIELDS
    ]
    return (
        extracted.dropna(subset="asin")
        .groupBy("asin")
        .agg(*fields)
        .dropna(how="all", subset=DETAIL_FIELDS)
    )


def build_fetch_queue(
    books: DataFrame, details: DataFrame, pages: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return books still missing a title or authors, with their previous fetch attempts and review counts."""

    def is_non_blank(column: str, alias: str) -> Column:
        return null_if_blank(F.col(column)).isNotNull().alias(alias)

    flags = books.select(
        "asin", F.lit(True).alias("listed"), is_non_blank("title", "has_title")
    )
    for table_flags in (
        details.select(
            "asin",
            is_non_blank("book_title", "has_title"),
            is_non_blank("author_names", "has_authors"),
        ),
        pages.select("asin", F.lit(True).alias("fetched"), "fetched_at"),
        reviews.select("asin", F.lit(True).alias("reviewed")),
    ):
        flags = flags.unionByName(table_flags, allowMissingColumns=True)
    return (
        flags.dropna(subset="asin")
        .groupBy("asin")
        .agg(
            F.bool_or("listed").alias("listed"),
            (F.count_if("has_title") == 0).alias("needs_title"),
            (F.count_if("has_authors") == 0).alias("needs_authors"),
            F.count("fetched").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("reviewed").alias("n_reviews"),
        )
        .filter(F.col("listed") & (F.col("needs_title") | F.col("needs_authors")))
        .drop("listed")
    )
