"""SQL definitions of the queries in :mod:`shelflens.plans.models` that have an exact result."""

from shelflens.plans.shared_sql import BOOK_SCORES

APPROX_SIMILAR_BOOKS_SQL = f"""
WITH {BOOK_SCORES},
unit AS (
    SELECT asin, word, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY asin)) AS weight
    FROM scored WHERE tfidf > 0)
SELECT a.asin AS asin_a, b.asin AS asin_b, sum(a.weight * b.weight) AS cosine
FROM unit a JOIN unit b ON a.word = b.word AND a.asin < b.asin GROUP BY ALL HAVING cosine >= 0.5"""
