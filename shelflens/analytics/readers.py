"""Readership analytics: reviewer profiles, author summaries and co-review graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.ratings import mean_rating, compute_rating_totals
from shelflens.functions.aggregates import latest, total
from shelflens.functions.reviews import votes
from shelflens.functions.text import review_length
from shelflens.operators.graph import (
    bipartite_core,
    symmetrize_edges,
    connected_components,
)
from shelflens.operators.joins import lookup_join, flag_matches
from shelflens.operators.overlap_join import high_overlap_pairs, overlapping_pairs
from shelflens.workspace import materialize


def get_reviewer_book_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(reviewer_id, asin)`` pairs."""
    return reviews.select("reviewer_id", "asin").dropna().distinct()


def summarize_reviewers(reviews: DataFrame) -> DataFrame:
    """Summarize each reviewer: latest name, review and book counts, mean rating, mean length and votes received."""
    return (
        reviews.dropna(subset="reviewer_id")
        .withColumns(
            {"votes": votes("helpful"), "length": review_length("review_text")}
        )
        .groupBy("reviewer_id")
        .agg(
            latest(F.col("reviewer_name"), "unix_review_time", "id").alias(
                "reviewer_name"
            ),
            F.count("*").alias("n_reviews"),
            F.count_distinct("asin").alias("n_books"),
            F.avg("overall").alias("mean_rating"),
            F.avg("length").alias("mean_length"),
            total("votes.helpful_votes").alias("helpful_votes"),
            total("votes.total_votes").alias("total_votes"),
        )
    )


def get_author_book_pairs(details: DataFrame) -> DataFrame:
    """Return the distinct ``(author, asin)`` pairs, with names trimmed and lowercased."""
    exploded = details.dropna(subset="asin").select(
        F.explode(F.split("author_names", ",")).alias("name"), "asin"
    )
    return (
        exploded.select(F.lower(F.trim("name")).alias("author"), "asin")
        .filter(F.col("author") != "")
        .distinct()
    )


def _count_returning_readers(
    author_books: DataFrame, authors: DataFrame, reviewer_books: DataFrame
) -> DataFrame:
    """Count the reviewers who reviewed two or more books by each author.

    Each of them must have reviewed a book other than the author's most reviewed one. Only those other books are
    joined to their reviewers, which avoids fanning out a bestseller's reviewers across all its authors.
    """
    top_books = authors.select("author", "top_asin")
    other_books = lookup_join(
        author_books.select("author", "asin"), top_books, "author"
    ).filter(F.col("asin") != F.col("top_asin"))
    book_counts = (
        lookup_join(reviewer_books, other_books, "asin")
        .groupBy("author", "reviewer_id", F.col("top_asin").alias("asin"))
        .count()
    )
    return (
        flag_matches(
            book_counts, reviewer_books, ["reviewer_id", "asin"], "read_top_book"
        )
        .groupBy("author")
        .agg(
            F.count_if((F.col("count") > 1) | F.col("read_top_book")).alias(
                "returning_readers"
            )
        )
    )


def summarize_authors(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize each author: book and review counts, mean rating, returning readers and most reviewed book."""
    author_books = materialize(
        lookup_join(
            get_author_book_pairs(details),
            compute_rating_totals(reviews),
            "asin",
            "left",
        ).fillna(0, "n_reviews")
    )
    authors = author_books.groupBy("author").agg(
        F.count("*").alias("n_books"),
        F.sum("n_reviews").alias("n_reviews"),
        mean_rating(),
        F.min(F.struct(-F.col("n_reviews"), "asin"))["asin"].alias("top_asin"),
    )
    return (
        authors.join(
            _count_returning_readers(
                author_books, authors, get_reviewer_book_pairs(reviews)
            ),
            "author",
            "left",
        )
        .fillna(0, "returning_readers")
        .select(
            "author",
            "n_books",
            "n_reviews",
            "mean_rating",
            "returning_readers",
            "top_asin",
        )
    )


def find_co_reviewed_books(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return book pairs with at least ``min_shared`` common reviewers, and the Jaccard index of their reviewer sets."""
    memberships = materialize(get_reviewer_book_pairs(reviews).toDF("member", "item"))
    reviewer_counts = memberships.groupBy("item").count()
    pairs = overlapping_pairs(memberships, min_shared)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            reviewer_counts.toDF(f"item_{side}", f"readers_{side}"),
            f"item_{side}",
        )
    union_size = F.col("readers_a") + F.col("readers_b") - F.col("n_shared")
    return pairs.select(
        F.col("item_a").alias("asin_a"),
        F.col("item_b").alias("asin_b"),
        "n_shared",
        (F.col("n_shared") / union_size).alias("jaccard"),
    )


def detect_review_rings(
    reviews: DataFrame,
    min_shared: int = 5,
    min_overlap_ratio: float = 0.5,
    min_size: int = 3,
) -> DataFrame:
    """Return the members of each ring of at least ``min_size`` reviewers who review largely the same books.

    Two reviewers are linked if they share at least ``min_shared`` books and at least ``min_overlap_ratio`` of each
    one's books. A ring is a connected component, identified by its smallest reviewer id. ``n_ring_books`` counts a
    member's books that another member also reviewed.

    Reviewers with identical book sets, such as one person's multiple accounts, are collapsed into a single node
    using a 128-bit digest of the set. Edges between them are counted without being enumerated.
    """
    reviewer_books = materialize(get_reviewer_book_pairs(reviews))
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "asin")).alias(half)
            for half in ("low", "high")
        ]
    )
    reviewers = reviewer_books.groupBy("reviewer_id").agg(
        F.count("*").alias("n_books"), digest.alias("digest")
    )
    reviewers = materialize(reviewers.filter(F.col("n_books") >= min_shared))
    book_set_keys = ["digest", "n_books"]
    nodes = materialize(
        reviewers.groupBy(*book_set_keys).agg(
            F.min("reviewer_id").alias("node"), F.count("*").alias("n_owners")
        )
    )

    memberships = lookup_join(
        reviewer_books.toDF("item", "member"),
        nodes.select("node", "n_books").toDF("item", "size"),
        "item",
    )
    edges = high_overlap_pairs(
        materialize(memberships), min_shared, min_overlap_ratio
    ).toDF("source", "target")
    edges = materialize(symmetrize_edges(edges))
    degrees = (
        lookup_join(edges.toDF("own", "node"), nodes, "node")
        .groupBy("own")
        .agg(F.sum("n_owners"))
    )
    components = nodes.join(connected_components(nodes, edges), "node")
    rings = components.groupBy("label").agg(
        F.min("node").alias("ring_id"), F.sum("n_owners").alias("ring_size")
    )
    ring_nodes = lookup_join(
        components, rings.filter(F.col("ring_size") >= min_size), "label"
    )
    n_links = (F.col("n_owners") - 1 + F.zeroifnull("n_linked")).alias("n_links")
    members = lookup_join(
        reviewers,
        ring_nodes.join(degrees.toDF("node", "n_linked"), "node", "left"),
        book_set_keys,
    )
    members = materialize(
        members.select("reviewer_id", "ring_id", "ring_size", n_links, "n_books")
    )

    member_books = lookup_join(
        reviewer_books, members.select("reviewer_id", "ring_id"), "reviewer_id"
    )
    with_member_counts = lookup_join(
        member_books,
        member_books.groupBy("ring_id", "asin").count(),
        ["ring_id", "asin"],
    )
    shared_counts = with_member_counts.groupBy("reviewer_id").agg(
        F.count_if(F.col("count") > 1).alias("n_ring_books")
    )
    return members.join(shared_counts, "reviewer_id")


def compute_k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the edges of the k-core of the reviewer-book graph, in which every node has degree at least ``k``."""
    core = bipartite_core(get_reviewer_book_pairs(reviews), k)
    with_degrees = core
    for key, degree_col in (
        ("reviewer_id", "reviewer_books"),
        ("asin", "book_reviewers"),
    ):
        with_degrees = lookup_join(
            with_degrees, core.groupBy(key).agg(F.count("*").alias(degree_col)), key
        )
    return with_degrees
