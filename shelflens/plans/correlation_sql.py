"""SQL definitions of the queries in :mod:`shelflens.plans.correlation`."""

from shelflens.plans.shared_sql import (
    BOOK_GENRES,
    BOOK_RATINGS,
    PEARSON,
    POINTS,
    REVIEW_LENGTH,
)

_MOMENT_AGGREGATES = """count(*) AS n_points, sum(x) AS sum_x, sum(y) AS sum_y,
       sum(x * y) AS sum_xy, sum(x * x) AS sum_xx, sum(y * y) AS sum_yy"""

LISTED_PRICES_SQL = "SELECT oid, asin, price FROM books"

DROP_INCOMPLETE_BOOKS_SQL = (
    "SELECT oid, asin, price FROM books WHERE asin IS NOT NULL AND NOT isnan(price)"
)

CAST_PRICE_SQL = (
    "SELECT oid, asin, price, price::FLOAT::DOUBLE AS rounded_price FROM books"
)

FILTER_POSITIVE_PRICE_SQL = (
    f"WITH {POINTS} SELECT oid, asin, x AS price FROM priced WHERE asin IS NOT NULL"
)

FILL_MISSING_TEXT_SQL = (
    "SELECT id, asin, coalesce(review_text, ' ') AS review_text FROM reviews"
)

REVIEW_LENGTH_SQL = (
    f"SELECT id, asin, {REVIEW_LENGTH}::INT AS review_length FROM reviews"
)

AVG_REVIEW_LENGTH_SQL = (
    f"WITH {POINTS} SELECT asin, n_reviews, y AS avg_length FROM lengths"
)

JOIN_PRICE_LENGTH_SQL = (
    f"WITH {POINTS} SELECT oid, asin, x AS price, y AS avg_length FROM points"
)

PRICE_LENGTH_CORRELATION_SQL = (
    f"WITH {POINTS} SELECT {_MOMENT_AGGREGATES}, {PEARSON} AS r FROM points"
)

PEARSON_MOMENTS_SQL = f"WITH {POINTS} SELECT {_MOMENT_AGGREGATES} FROM points"

PEARSON_COEFFICIENT_SQL = (
    f"WITH {POINTS} SELECT count(*) AS n_points, {PEARSON} AS r FROM points"
)

PRICE_LENGTH_POINTS_SQL = f"""
WITH {POINTS}
SELECT oid, asin, n_reviews, x AS price, y AS avg_length,
       CASE WHEN min(x) OVER () < max(x) OVER ()
            THEN regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x END AS fitted_length
FROM points"""

CORRELATION_BY_GENRE_SQL = f"""
WITH {POINTS}, {BOOK_GENRES}
SELECT genre, count(*) AS n_points, avg(x) AS mean_price, avg(y) AS mean_length, {PEARSON} AS r
FROM points JOIN book_genres USING (oid) GROUP BY genre"""

CORRELATION_OVER_TIME_SQL = f"""
WITH {POINTS},
dated AS (
    SELECT asin, year(epoch_ms(unix_review_time * 1000::BIGINT))::INT AS written, {REVIEW_LENGTH} AS length
    FROM reviews WHERE unix_review_time > 0),
years AS (SELECT DISTINCT written AS review_year FROM dated),
as_of AS (SELECT review_year, asin, avg(length) AS y FROM years JOIN dated ON written <= review_year GROUP BY ALL)
SELECT review_year, count(x) AS n_points, {PEARSON} AS r
FROM years LEFT JOIN (SELECT * FROM as_of JOIN priced USING (asin)) USING (review_year) GROUP BY review_year"""

PRICE_LENGTH_SPEARMAN_SQL = f"""
WITH {POINTS}
SELECT count(*) AS n_points, {PEARSON} AS rho
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2
      FROM points) AS ranks(x, y)"""

BOOK_METRIC_CORRELATIONS_SQL = f"""
WITH {POINTS}, {BOOK_RATINGS},
metrics AS (
    SELECT oid, 'price' AS metric, x AS value FROM priced
    UNION ALL SELECT oid, 'sales_rank', list_min(map_values(sales_rank)) FROM books
    UNION ALL SELECT oid, 'n_reviews', coalesce(n_reviews, 0) FROM books LEFT JOIN ratings USING (asin)
    UNION ALL SELECT oid, 'mean_rating', mean_rating FROM books JOIN ratings USING (asin)
    UNION ALL SELECT oid, 'avg_length', y FROM books JOIN lengths USING (asin)),
names AS (SELECT unnest(['price', 'sales_rank', 'n_reviews', 'mean_rating', 'avg_length']) AS metric),
paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM metrics a JOIN metrics b USING (oid) WHERE a.value IS NOT NULL AND b.value IS NOT NULL)
SELECT metric_a, metric_b, count(x) AS n_points, {PEARSON} AS r
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM names a JOIN names b ON a.metric < b.metric)
LEFT JOIN paired USING (metric_a, metric_b) GROUP BY ALL"""

PRICE_DECILE_PROFILE_SQL = f"""
WITH {POINTS}
SELECT decile, count(*) AS n_points, min(x) AS min_price, max(x) AS max_price,
       avg(y) AS mean_length, median(y) AS median_length
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY x) - 1) // count(*) OVER ())::INT AS decile FROM points)
GROUP BY decile"""
