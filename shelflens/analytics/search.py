"""Catalogue and review text search, for a single query or for all logged searches."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.catalog import backfill_book_details
from shelflens.functions.aggregates import latest
from shelflens.functions.hashing import bucket
from shelflens.functions.requests import SEARCH_PREFIX, search_text
from shelflens.functions.text import contains_ignoring_case
from shelflens.operators import tfidf
from shelflens.operators.edit_join import edit_distance_join
from shelflens.operators.joins import partition_by_block, lookup_join, semi_join
from shelflens.operators.ranking import (
    score_sort_key,
    first_per_key,
    rank_within,
    top_k_per_group,
)
from shelflens.operators.substring_join import find_contained_terms
from shelflens.workspace import materialize, materialize_and_observe

SEARCH_FIELDS = ("title", "author")
# Approximate maximum number of postings per task in a ranked search.
POSTINGS_PER_SHARD = 500_000
# Factor by which the posting list scan depth grows on each iteration of a ranked search.
DEEPENING = 8


def search_by_title(books: DataFrame, details: DataFrame, text: str) -> DataFrame:
    """Return the books whose original or backfilled title contains ``text``, ignoring case."""
    return backfill_book_details(books, details).filter(
        contains_ignoring_case("title", text)
    )


def search_by_author(books: DataFrame, details: DataFrame, text: str) -> DataFrame:
    """Return the books whose authors contain ``text`` in any details row, with the latest matching ``author_names``."""
    matches = details.filter(contains_ignoring_case("author_names", text))
    return lookup_join(
        books,
        matches.groupBy("asin").agg(
            latest(F.col("author_names"), "oid").alias("author_names")
        ),
        "asin",
    )


def _build_search_entries(books: DataFrame, details: DataFrame) -> DataFrame:
    """Build ``(search_field, entry, n_books, text)`` rows. A term in any of an entry's texts matches all its books."""
    titles = (
        backfill_book_details(books.select("asin", "title"), details)
        .groupBy(F.lower("title").alias("text"))
        .agg(F.count("*").alias("n_books"))
        .select(
            F.lit("title").alias("search_field"),
            F.md5("text").alias("entry"),
            "n_books",
            "text",
        )
    )
    author_names = details.select(
        "asin", F.lower("author_names").alias("text")
    ).distinct()
    authors = lookup_join(
        author_names, books.groupBy("asin").agg(F.count("*").alias("n_books")), "asin"
    )
    return titles.union(authors.select(F.lit("author"), "asin", "n_books", "text"))


def _extract_logged_searches(logs: DataFrame) -> DataFrame:
    """Return ``(search_field, term)`` for every title or author search."""
    request = F.col("request")
    field_terms = [
        F.struct(
            F.lit(field).alias("search_field"),
            search_text(request, field).alias("term"),
        )
        for field in SEARCH_FIELDS
    ]
    return (
        logs.filter(request.startswith(SEARCH_PREFIX))
        .select(F.inline(F.array(*field_terms)))
        .dropna()
    )


def replay_searches(logs: DataFrame, books: DataFrame, details: DataFrame) -> DataFrame:
    """Count the searches and matching books for each logged title or author search term."""
    terms = materialize(
        _extract_logged_searches(logs)
        .groupBy("search_field", F.lower(F.trim("term")).alias("term"))
        .agg(F.count("*").alias("n_searches"))
        .filter(F.col("term") != "")
    )
    hits = find_contained_terms(
        _build_search_entries(books, details), terms, "search_field"
    )
    match_counts = hits.groupBy("search_field", "term").agg(
        F.sum("n_books").alias("n_matches")
    )
    return terms.join(match_counts, ["search_field", "term"], "left").fillna(
        0, "n_matches"
    )


def _explode_distinct_words(text: str) -> Column:
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )


def suggest_corrections(
    logs: DataFrame, books: DataFrame, details: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest a spelling correction for each search word missing from the title or author vocabulary it targets.

    A ``suggestion`` is the closest word within ``max_edits`` edits that changes less than half of the word, or null.
    Ties are broken by highest book count, then alphabetically. ``n_searches`` counts each search once.
    """
    catalog_details = semi_join(details, books, "asin")
    texts = (
        books.dropna(subset="asin")
        .select(
            F.lit("title").alias("search_field"), "asin", F.col("title").alias("text")
        )
        .union(catalog_details.select(F.lit("title"), "asin", "book_title"))
        .union(catalog_details.select(F.lit("author"), "asin", "author_names"))
    )
    book_words = texts.select(
        "search_field", "asin", _explode_distinct_words("text").alias("word")
    )
    known_words = materialize(
        book_words.groupBy("search_field", "word").agg(
            F.count_distinct("asin").alias("n_books")
        )
    )
    query_words = _extract_logged_searches(logs).select(
        "search_field", _explode_distinct_words("term").alias("word")
    )
    join_keys = ["search_field", "word"]
    unknown_words = materialize(
        query_words.groupBy(*join_keys)
        .agg(F.count("*").alias("n_searches"))
        .join(known_words, join_keys, "left_anti")
    )

    candidates = edit_distance_join(
        unknown_words.select(*join_keys),
        known_words.withColumnRenamed("word", "known_word"),
        "search_field",
        max_edits,
    )
    order = ["distance", F.desc("n_books"), "known_word"]
    suggestions = first_per_key(
        candidates.filter(2 * F.col("distance") < F.length("word")), join_keys, order
    )
    return unknown_words.join(
        suggestions.select(
            *join_keys, F.col("known_word").alias("suggestion"), "distance"
        ),
        join_keys,
        "left",
    )


def extract_title_queries(logs: DataFrame) -> DataFrame:
    """Return the distinct title search queries as ``query_text``."""
    searches = logs.filter(F.col("request").startswith(SEARCH_PREFIX))
    return (
        searches.select(search_text(F.col("request"), "title").alias("query_text"))
        .dropna()
        .distinct()
    )


def _build_ranked_postings(words: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build ``(word, asin, tfidf, rank)`` postings for the given words, ranked per word by descending TF-IDF."""
    counts = materialize(semi_join(tfidf.term_counts(reviews), words, "word"))
    lengths = materialize(tfidf.text_lengths(reviews))
    idf = tfidf.with_idf(tfidf.document_frequencies(counts), lengths.agg(F.count("*")))
    scored = lookup_join(
        tfidf.with_term_frequency(lookup_join(counts, lengths, "asin")), idf, "word"
    )
    postings = materialize(
        scored.select(
            "word", "asin", (F.col("term_frequency") * F.col("idf")).alias("tfidf")
        )
    )
    return materialize(rank_within(postings, "word", [F.desc("tfidf"), "asin"]))


def _filter_matchable_term_sets(term_sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Keep the term sets whose ``words`` all occur in the corpus.

    Adds each set's two ``rarest`` words and its minimum document frequency as ``fewest``.
    """
    words_by_rarity = F.sort_array(F.collect_list(F.struct("n_books", "word")))["word"]
    return (
        lookup_join(term_sets.withColumn("word", F.explode("words")), sizes, "word")
        .groupBy("words")
        .agg(
            F.count("*").alias("n_known"),
            F.slice(words_by_rarity, 1, 2).alias("rarest"),
            F.min("n_books").alias("fewest"),
        )
        .filter(F.col("n_known") == F.size("words"))
        .drop("n_known")
    )


def _best_within(
    asked: DataFrame, postings: DataFrame, depth: int, k: int, n_blocks: int
) -> DataFrame:
    """Return the top ``k`` matches for each term set among the first ``depth`` postings of any of its ``words``."""
    word, rarest = F.col("word"), F.col("rarest")[0]
    filter_word = (
        F.when(word == rarest, F.element_at("rarest", -1))
        .otherwise(rarest)
        .alias("partner")
    )
    # Once the rarest word's posting list is exhausted, the other words can't add a match.
    scan_terms = asked.filter((word == rarest) | (F.col("fewest") > depth)).select(
        "words", "word", filter_word
    )
    block = bucket(n_blocks, "asin").alias("block")
    is_within_depth = F.col("rank") <= depth
    block_terms = lookup_join(
        scan_terms,
        postings.filter(is_within_depth).select("word", block).distinct(),
        "word",
    )
    block_postings = partition_by_block(postings, block, n_blocks).hint("shuffle_hash")
    # Co-partition the term sets with the postings to generate, filter and score candidates without another shuffle.
    matches = (
        partition_by_block(block_terms, F.col("block"), n_blocks)
        .join(block_postings.filter(is_within_depth), ["block", "word"])
        .select("block", "words", "asin", F.col("partner").alias("word"))
        .join(block_postings, ["block", "asin", "word"], "left_semi")
        .select("block", "words", "asin")
        .distinct()
        .withColumn("word", F.explode("words"))
        .join(block_postings, ["block", "asin", "word"])
        .groupBy("block", "words", "asin")
        .agg(F.count("*").alias("n_found"), F.sum("tfidf").alias("score"))
        .filter(F.col("n_found") == F.size("words"))
        .select("words", "asin", "score")
    )
    return top_k_per_group(
        matches, "words", [score_sort_key("score", 9).desc(), "asin"], k
    )


def rank_books(queries: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` books by summed TF-IDF whose reviews contain all words of each distinct ``query_text``.

    Runs the threshold algorithm (Fagin et al., 2001) once per term set. Only the top postings of each word are
    scored. The next posting of each word gives an upper bound on unseen books, and only term sets whose ``k``-th match
    doesn't exceed that bound are scanned deeper. This avoids joining a common word's full posting list to every query
    that contains it, and the result is still exact.
    """
    words = F.sort_array(
        F.array_distinct(F.array_remove(F.split("query_text", " "), ""))
    ).alias("words")
    tokenized_queries = materialize(queries.select("query_text", words))
    term_sets = tokenized_queries.select("words").distinct()
    postings = _build_ranked_postings(
        term_sets.select(F.explode("words").alias("word")), reviews
    )
    doc_freqs = postings.groupBy("word").agg(F.count("*").alias("n_books"))
    doc_freqs, n_postings = materialize_and_observe(
        doc_freqs, F.zeroifnull(F.sum("n_books"))
    )
    n_blocks = max(
        reviews.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_postings / POSTINGS_PER_SHARD),
    )
    pending = materialize(_filter_matchable_term_sets(term_sets, doc_freqs))
    depth = k
    results = []
    while True:
        query_terms = pending.withColumn("word", F.explode("words"))
        depth = depth * DEEPENING
        top_matches = materialize(
            _best_within(query_terms, postings, depth, k, n_blocks)
        )
        frontier = lookup_join(
            query_terms, postings.filter(F.col("rank") == depth + 1), "word"
        ).groupBy(*pending.columns)
        bounds = frontier.agg(
            F.count("*").alias("n_going_on"), F.sum("tfidf").alias("bound")
        )
        # A zero bound means every book contains all the words and scores zero, so the lowest asins are already scanned.
        may_improve = (F.col("n_going_on") == F.size("words")) & (F.col("bound") > 0)
        exceeds_bound = (
            score_sort_key("score", 9) > score_sort_key("bound", 9) + 1
        ).eqNullSafe(True)
        unresolved = (
            bounds.filter(may_improve)
            .join(top_matches.filter(F.col("place") == k), "words", "left")
            .filter(~exceeds_bound)
        )
        pending, n_pending = materialize_and_observe(
            unresolved.select(*pending.columns), F.count("*")
        )
        results.append(top_matches.join(pending, "words", "left_anti"))
        if not n_pending:
            break
    return lookup_join(
        tokenized_queries, reduce(DataFrame.union, results), "words"
    ).select("query_text", "place", "asin", "score")
