"""SQL definitions of the final results of the queries in :mod:`shelflens.plans.streams`."""

from shelflens.plans.shared_sql import PEARSON, POINTS, SPLIT_WORDS, TIMED_LOGS, scored

STREAM_ADD_REVIEWS_SQL = """
SELECT * EXCLUDE (received_at) FROM review_submissions
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM reviews) AND asin IN (SELECT asin FROM books)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY submission_id) = 1"""

STREAM_BOOK_RATINGS_SQL = """
SELECT asin, count(*) AS n_reviews, avg(overall) AS mean_rating,
       first(id ORDER BY unix_review_time DESC NULLS LAST, id DESC) AS latest_id
FROM reviews WHERE asin IS NOT NULL GROUP BY asin"""

STREAM_TFIDF_SQL = f"""
WITH counts AS (
    SELECT asin, word, count(*) AS word_count
    FROM (SELECT asin, unnest({SPLIT_WORDS}) AS word FROM (SELECT DISTINCT * FROM review_submissions)) GROUP BY ALL),
{scored("asin")}
SELECT asin, word, word_count, tfidf FROM scored WHERE asin IS NOT NULL"""

STREAM_PRICE_LENGTH_CORRELATION_SQL = f"""
WITH {POINTS}
SELECT (SELECT count(*) FROM reviews) AS n_reviews, count(*) AS n_points, {PEARSON} AS r FROM points"""

STREAM_REQUEST_HEALTH_SQL = f"""
WITH {TIMED_LOGS}
SELECT time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, count(*) AS n_requests,
       count(*) FILTER (response = '404') AS n_not_found, count(*) FILTER (is_server_error) AS n_server_errors,
       n_server_errors / n_requests AS error_share
FROM logs WHERE requested_at IS NOT NULL GROUP BY window_start"""

STREAM_TRENDING_BOOKS_SQL = f"""
WITH {TIMED_LOGS},
views AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, viewed
    FROM logs WHERE requested_at IS NOT NULL AND viewed IS NOT NULL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, viewed)::INT AS place,
       viewed AS asin, count(*) AS n_views
FROM views GROUP BY window_start, viewed QUALIFY place <= 5"""

STREAM_REVIEWER_SESSIONS_SQL = """
WITH sent AS (
    SELECT DISTINCT submission_id, reviewer_id, received_at AT TIME ZONE 'UTC' AS sent_at, overall
    FROM review_submissions WHERE reviewer_id IS NOT NULL),
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY reviewer_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM sent)
SELECT reviewer_id, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS n_submissions, avg(overall) AS mean_rating
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY reviewer_id ORDER BY sent_at) AS sitting FROM marked)
GROUP BY reviewer_id, sitting"""

STREAM_NEW_BOOK_REVIEWS_SQL = """
SELECT b.submission_id, b.asin, count(DISTINCT r.submission_id) AS n_reviews,
       min(r.received_at) AT TIME ZONE 'UTC' AS first_review_at
FROM book_submissions b LEFT JOIN review_submissions r
  ON r.asin = b.asin AND r.received_at BETWEEN b.received_at AND b.received_at + INTERVAL 24 HOUR
GROUP BY b.submission_id, b.asin"""
