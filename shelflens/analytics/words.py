"""Review text analytics: word counts, TF-IDF scores, keywords and phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelflens.analytics.catalog import get_genres_by_asin
from shelflens.functions.text import word_pairs, words
from shelflens.operators import tfidf
from shelflens.operators.cosine_join import similar_pairs
from shelflens.operators.joins import lookup_join
from shelflens.operators.ranking import score_sort_key, top_k, top_k_per_group
from shelflens.schemas import SCORES
from shelflens.workspace import materialize

POSITIVE_RATINGS = (4, 5)
NEGATIVE_RATINGS = (1, 2)


def _select_top_keywords(scores: DataFrame, document_col: str, k: int) -> DataFrame:
    candidates = scores.filter((F.col("word") != "") & (F.col("tfidf") > 0))
    return top_k_per_group(
        candidates, document_col, [score_sort_key("tfidf").desc(), "word"], k
    )


def compute_word_counts(reviews: DataFrame) -> DataFrame:
    """Count the occurrences of each word across all reviews."""
    return tfidf.tokens(reviews).groupBy("word").agg(F.count("*").alias("word_count"))


def compute_book_tfidf(reviews: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Compute TF-IDF per book and word, treating all reviews of a book as one document.

    ``sizes`` is an optional precomputed table of :func:`tfidf.text_bytes` and :func:`tfidf.has_text` per asin.
    """
    sizes = (
        materialize(reviews.groupBy("asin").agg(tfidf.text_bytes(), tfidf.has_text()))
        if sizes is None
        else sizes
    )
    # Count the books in the same pass that identifies the large documents.
    corpus_stats = Observation()
    counts = tfidf.term_counts_with_lengths(
        reviews,
        sizes=sizes.observe(corpus_stats, F.count_if("has_text").alias("n_books")),
    )
    return tfidf.score_terms(counts, size=corpus_stats.get["n_books"]).select(
        *SCORES.fieldNames()
    )


def compute_review_tfidf(reviews: DataFrame) -> DataFrame:
    """Compute TF-IDF per review and word, treating each review as a document."""
    counts = tfidf.count_terms_per_row(reviews, "id", words("review_text"))
    return tfidf.score_terms(counts, "id").select(
        "id", "word", "term_frequency", "idf", "tfidf"
    )


def vocabulary(reviews: DataFrame) -> DataFrame:
    """Return each word with its document frequency across books and its IDF."""
    doc_freqs = tfidf.document_frequencies(tfidf.term_counts_with_lengths(reviews))
    return tfidf.with_idf(
        doc_freqs, tfidf.corpus_size(reviews.dropna(subset="review_text"))
    )


def get_top_term_counts(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` (book, word) pairs with the highest counts."""
    order = [F.desc("word_count"), F.asc_nulls_last("asin"), "word"]
    return tfidf.with_term_frequency(
        top_k(tfidf.term_counts_with_lengths(reviews), order, k)
    )


def get_top_idf_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` (word, book) pairs with the highest IDF."""
    book_words = materialize(
        tfidf.term_counts_with_lengths(reviews).select("asin", "word")
    )
    # A word can only be in the top k if its highest-ranked pair is, so only k words need to be looked up.
    min_asin = F.min("asin").alias("asin")
    order = ["doc_freq", F.asc_nulls_last("asin"), "word"]
    rarest_words = (
        book_words.groupBy("word")
        .agg(F.count("*").alias("doc_freq"), min_asin)
        .orderBy(*order)
        .limit(k)
    )
    pairs = top_k(
        book_words.join(F.broadcast(rarest_words.drop("asin")), "word"), order, k
    )
    return tfidf.with_idf(pairs, tfidf.corpus_size(book_words)).select(
        "place", "word", "asin", "idf"
    )


def rank_scores(scores: DataFrame, k: int = 20, ascending: bool = True) -> DataFrame:
    """Return the ``k`` lowest TF-IDF scores across all books, or the highest if ``ascending`` is false."""
    score = score_sort_key("tfidf")
    order = [score.asc() if ascending else score.desc(), "asin", "word"]
    return top_k(scores.select("asin", "word", "tfidf"), order, k)


def extract_book_keywords(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords for each book by TF-IDF."""
    return _select_top_keywords(scores, "asin", k).select(
        "asin", "place", "word", "tfidf"
    )


def extract_genre_keywords(
    books: DataFrame, reviews: DataFrame, k: int = 25
) -> DataFrame:
    """Return the top ``k`` keywords for each genre by TF-IDF, treating all reviews of a genre as one document."""
    genre_reviews = lookup_join(
        reviews.select("asin", "review_text"), get_genres_by_asin(books), "asin"
    )
    counts = materialize(tfidf.term_counts(genre_reviews, "genre"))
    scores = tfidf.score_terms(
        tfidf.with_lengths(counts, tfidf.document_lengths(counts, "genre"), "genre"),
        "genre",
    )
    return _select_top_keywords(scores, "genre", k).select(
        "genre", "place", "word", "word_count", "tfidf"
    )


def find_similar_books(reviews: DataFrame, min_cosine: float = 0.5) -> DataFrame:
    """Find all book pairs with a TF-IDF cosine similarity of at least ``min_cosine``. The result is exact."""
    (n_documents,) = tfidf.corpus_size(reviews.dropna(subset="review_text")).first()
    # Cosine similarity is scale-invariant, so the counts don't need normalizing by document length.
    counts = tfidf.score_terms(tfidf.term_counts_with_lengths(reviews)).select(
        "asin", "word", "word_count", "doc_freq"
    )
    vectors = counts.toDF("item", "feature", "weight", "doc_freq")
    idf = F.ln(n_documents / F.col("doc_freq"))
    return similar_pairs(vectors, min_cosine, idf).toDF("asin_a", "asin_b", "cosine")


def compute_word_polarity(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Compute each word's likelihood ratio for positive versus negative reviews, with add-one smoothing."""
    labelled_reviews = reviews.filter(
        F.col("review_text").isNotNull()
        & F.col("overall").isin(*POSITIVE_RATINGS, *NEGATIVE_RATINGS)
    )
    is_positive = F.col("overall").isin(*POSITIVE_RATINGS)
    count_exprs = [
        F.count_if(is_positive).alias("n_good"),
        F.count_if(~is_positive).alias("n_bad"),
    ]
    totals = labelled_reviews.agg(F.struct(*count_exprs)).scalar()
    positive_rate, negative_rate = (
        (F.col(name) + 1) / (totals[name] + 2) for name in ("n_good", "n_bad")
    )
    return (
        labelled_reviews.select(
            "overall", F.explode(F.array_distinct(words("review_text"))).alias("word")
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(*count_exprs)
        .filter(F.col("n_good") + F.col("n_bad") >= min_reviews)
        .withColumn("good_ratio", positive_rate / negative_rate)
    )


def phrases(reviews: DataFrame, min_count: int = 10) -> DataFrame:
    """Return frequent bigrams with their lift: the observed count over the count expected for independent words."""
    first, second = (F.substring_index("word", " ", side) for side in (1, -1))
    bigrams = materialize(
        tfidf.term_counts_with_lengths(reviews, split=word_pairs)
        .groupBy("word")
        .agg(F.sum("word_count").alias("n_pairs"), F.count("asin").alias("n_books"))
        .select(
            first.alias("first_word"), second.alias("second_word"), "n_pairs", "n_books"
        )
    )
    frequent_bigrams = bigrams.filter(F.col("n_pairs") >= min_count)
    for word_col in ("first_word", "second_word"):
        frequent_bigrams = lookup_join(
            frequent_bigrams,
            bigrams.groupBy(word_col).agg(
                F.sum("n_pairs").cast("double").alias(f"n_{word_col}")
            ),
            word_col,
        )
    total_bigrams = bigrams.agg(F.sum("n_pairs").cast("double")).scalar()
    lift = (
        F.col("n_pairs")
        * total_bigrams
        / (F.col("n_first_word") * F.col("n_second_word"))
    )
    return frequent_bigrams.select(*bigrams.columns, lift.alias("lift"))
