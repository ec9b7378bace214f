"""SQL definitions of the queries in :mod:`shelflens.plans.traffic`."""

from shelflens.plans.shared_sql import TIMED_LOGS

ROUTE_TRAFFIC_SQL = rf"""
WITH {TIMED_LOGS}
SELECT date_trunc('hour', requested_at) AS hour_start,
       coalesce(nullif(regexp_extract(request, '^([A-Z]+) /', 1), ''), 'unknown') AS http_method,
       coalesce(nullif(regexp_extract(request, '^[A-Z]+ (/[^/?]*)', 1), ''), 'unknown') AS route,
       count(*) AS n_requests, count(*) FILTER (regexp_full_match(response, '[23]\d\d')) AS n_ok,
       count(*) FILTER (regexp_full_match(response, '4\d\d')) AS n_client_errors,
       count(*) FILTER (is_server_error) AS n_server_errors
FROM logs GROUP BY ALL"""

ERROR_EPISODES_SQL = f"""
WITH {TIMED_LOGS},
bad AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS slot, count(*) AS n, count(*) FILTER (is_server_error) AS e
    FROM logs WHERE requested_at IS NOT NULL GROUP BY slot HAVING 4 * e >= n),
marked AS (SELECT *, lag(slot) OVER (ORDER BY slot) IS DISTINCT FROM slot - INTERVAL 10 MINUTE AS opens FROM bad)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at,
       sum(n)::BIGINT AS n_requests, sum(e)::BIGINT AS n_server_errors
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY slot) AS run FROM marked) GROUP BY run"""

RATING_AT_VIEW_SQL = f"""
WITH {TIMED_LOGS}
SELECT logs.id, viewed AS asin, requested_at AS viewed_at, count(overall) AS n_ratings, avg(overall) AS mean_rating
FROM logs LEFT JOIN reviews ON reviews.asin = viewed AND unix_review_time BETWEEN 1 AND epoch(requested_at)
WHERE viewed IS NOT NULL AND requested_at IS NOT NULL GROUP BY logs.id, viewed, requested_at"""

DAILY_ACTIVITY_SQL = f"""
WITH {TIMED_LOGS},
events AS (
    SELECT 'request' AS kind, requested_at AS happened_at, request, viewed FROM logs
    UNION ALL SELECT 'review', min(received_at) AT TIME ZONE 'UTC', NULL, NULL
              FROM review_submissions GROUP BY submission_id
    UNION ALL SELECT 'book', min(received_at) AT TIME ZONE 'UTC', NULL, NULL
              FROM book_submissions GROUP BY submission_id)
SELECT happened_at::DATE AS activity_day, count(*) FILTER (kind = 'request') AS n_requests,
       count(viewed) AS n_views, count(DISTINCT viewed) AS books_viewed,
       count(*) FILTER (request ^@ 'GET /search?') AS n_searches,
       count(*) FILTER (kind = 'review') AS reviews_sent, count(*) FILTER (kind = 'book') AS books_sent
FROM events WHERE happened_at IS NOT NULL GROUP BY ALL"""
