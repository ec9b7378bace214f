"""Graph analytics on the catalogue's related-book links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.catalog import get_main_genres
from shelflens.analytics.ratings import compute_rating_totals
from shelflens.functions.books import link_lists
from shelflens.operators import graph
from shelflens.operators.communities import find_communities
from shelflens.operators.joins import lookup_join, flag_matches, semi_join
from shelflens.schemas import LINK_TYPES
from shelflens.workspace import materialize


def _explode_links(books: DataFrame, link_types: Sequence[str]) -> DataFrame:
    return (
        books.select("asin", F.inline(link_lists(F.col("related"), link_types)))
        .select(
            "asin",
            "link_type",
            F.posexplode("targets").alias("position", "target_asin"),
        )
        .dropna(subset=["asin", "target_asin"])
    )


def _build_nodes(books: DataFrame) -> DataFrame:
    return books.select(F.col("asin").alias("node")).dropna().distinct()


def _build_edges(books: DataFrame, link_types: Sequence[str]) -> DataFrame:
    """Return the edges between catalogued books, excluding self-loops. May contain duplicates."""
    links = _explode_links(books, link_types).select(
        F.col("asin").alias("source"), F.col("target_asin").alias("target")
    )
    return semi_join(
        links.filter(F.col("source") != F.col("target")),
        _build_nodes(books).toDF("target"),
        "target",
    )


def build_link_table(books: DataFrame) -> DataFrame:
    """Return each distinct link with its earliest list position and whether its target exists and links back."""
    source = F.col("asin")
    target = F.col("target_asin")
    list_rank = F.col("position") + 1
    # Group by the unordered pair of books to detect mutual links without a self-join.
    book_pairs = (
        _explode_links(books, LINK_TYPES)
        .groupBy(
            "link_type",
            F.least(source, target).alias("low"),
            F.greatest(source, target).alias("high"),
        )
        .agg(
            F.min(F.when(source <= target, list_rank)).alias("up"),
            F.min(F.when(source > target, list_rank)).alias("down"),
        )
    )
    is_mutual = (F.col("up").isNotNull() & F.col("down").isNotNull()) | (
        F.col("low") == F.col("high")
    )
    directions = F.stack(F.lit(2), "low", "high", "up", "high", "low", "down")
    links = book_pairs.select(
        "link_type",
        is_mutual.alias("is_mutual"),
        directions.alias("asin", "target_asin", "first_place"),
    ).dropna(subset="first_place")
    return flag_matches(
        links, _build_nodes(books).toDF("target_asin"), "target_asin", "target_known"
    ).select(
        "asin", "link_type", "target_asin", "first_place", "target_known", "is_mutual"
    )


def pagerank(
    books: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each book's PageRank in the also-bought graph."""
    edges = _build_edges(books, ["also_bought"]).distinct()
    return graph.pagerank(
        _build_nodes(books), edges, n_iterations, damping
    ).withColumnRenamed("node", "asin")


def find_bought_together_groups(books: DataFrame) -> DataFrame:
    """Assign each book to its connected component in the bought-together graph."""
    components = graph.connected_components(
        _build_nodes(books), _build_edges(books, ["bought_together"])
    )
    return graph.canonicalize_labels(components).toDF(
        "asin", "group_asin", "group_size"
    )


def find_shortest_paths_to(books: DataFrame, target_asin: str | None) -> DataFrame:
    """Return the hop count and next hop of each book's shortest path to ``target_asin`` over related-book links."""
    nodes = _build_nodes(books)
    paths = graph.shortest_paths_to(
        _build_edges(books, LINK_TYPES).distinct(),
        nodes.filter(F.col("node") == F.lit(target_asin)),
    )
    return nodes.join(paths, "node", "left").toDF("asin", "hops", "next_asin")


def get_most_reviewed_asin(books: DataFrame, reviews: DataFrame) -> str | None:
    """Return the most-reviewed catalogued asin (the smallest on ties), or ``None`` if the catalogue is empty."""
    review_counts = lookup_join(
        _build_nodes(books).toDF("asin"), compute_rating_totals(reviews), "asin", "left"
    )
    return review_counts.agg(
        F.min(F.struct(-F.zeroifnull("n_reviews"), "asin"))["asin"]
    ).first()[0]


def propagate_genres(books: DataFrame) -> DataFrame:
    """Return each book's main genre, falling back to the most common genre among the nearest labelled books."""
    seed_labels = (
        get_main_genres(books)
        .dropna(subset="genre")
        .select("asin", "genre")
        .toDF("node", "label")
    )
    propagated_labels = graph.propagate_labels(
        graph.symmetrize_edges(_build_edges(books, LINK_TYPES)), seed_labels
    )
    node_labels = _build_nodes(books).join(propagated_labels, "node", "left")
    return node_labels.select("node", "label", "wave").toDF(
        "asin", "genre", "filled_round"
    )


def detect_communities(books: DataFrame) -> DataFrame:
    """Assign each book to a community in the also-bought graph, using only the link structure."""
    nodes = _build_nodes(books)
    edges = materialize(graph.symmetrize_edges(_build_edges(books, ["also_bought"])))
    degrees = edges.groupBy(F.col("source").alias("node")).count()
    return (
        graph.canonicalize_labels(find_communities(nodes, edges))
        .join(degrees, "node", "left")
        .select("node", F.zeroifnull("count"), "smallest", "size")
        .toDF("asin", "n_neighbours", "community_asin", "community_size")
    )
