"""SQL definitions of the non-iterative queries in :mod:`shelflens.plans.readers`."""

from shelflens.plans.shared_sql import BOOK_RATINGS, REVIEW_LENGTH

_DATED_CTE = """
dated AS (
    SELECT *, CASE WHEN unix_review_time > 0 THEN epoch_ms(unix_review_time * 1000::BIGINT)::DATE END AS review_day
    FROM reviews WHERE asin IS NOT NULL)"""

_VOTES_CTE = r"""
voted AS (
    SELECT *, CASE WHEN a <= b THEN a END AS helpful_votes, CASE WHEN a <= b THEN b END AS total_votes
    FROM (SELECT *, try_cast(regexp_extract(helpful, '^\[(\d{1,9}), (\d{1,9})\]$', 1) AS BIGINT) AS a,
                 try_cast(regexp_extract(helpful, '^\[(\d{1,9}), (\d{1,9})\]$', 2) AS BIGINT) AS b
          FROM reviews))"""

BOOK_RATING_SUMMARY_SQL = f"""
WITH {_DATED_CTE}
SELECT asin, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers,
       count(*) FILTER (overall = 1) AS stars_1, count(*) FILTER (overall = 2) AS stars_2,
       count(*) FILTER (overall = 3) AS stars_3, count(*) FILTER (overall = 4) AS stars_4,
       count(*) FILTER (overall = 5) AS stars_5,
       avg(overall) AS mean_rating, min(review_day) AS first_day, max(review_day) AS last_day
FROM dated GROUP BY asin"""

MOST_HELPFUL_REVIEWS_SQL = f"""
WITH {_VOTES_CTE}
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY (a + 1) / (b + 2) DESC, b DESC, id)::INT AS place,
       id, helpful_votes, total_votes, (a + 1) / (b + 2) AS score, overall, summary
FROM voted WHERE asin IS NOT NULL AND total_votes > 0 QUALIFY place <= 3"""

RATING_HISTORY_SQL = f"""
WITH {_DATED_CTE}
SELECT asin, date_trunc('month', review_day)::DATE AS month_start, count(*) AS n_ratings, avg(overall) AS mean_rating,
       sum(count(*)) OVER so_far::BIGINT AS total_ratings,
       sum(sum(overall)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM dated WHERE overall IS NOT NULL AND review_day IS NOT NULL GROUP BY asin, month_start
WINDOW so_far AS (PARTITION BY asin ORDER BY month_start)"""

REVIEW_BURSTS_SQL = f"""
WITH {_DATED_CTE},
ages AS (
    SELECT asin, days.review_day, days.review_day - dated.review_day AS age, overall
    FROM (SELECT DISTINCT asin, review_day FROM dated) days JOIN dated USING (asin))
SELECT asin, review_day, count(*) FILTER (age BETWEEN 0 AND 6) AS n_recent,
       count(*) FILTER (age BETWEEN 7 AND 96) AS n_earlier, avg(overall) FILTER (age BETWEEN 0 AND 6) AS recent_rating
FROM ages GROUP BY ALL HAVING n_recent >= 5 AND n_recent > n_earlier"""

REVIEWER_SUMMARY_SQL = f"""
WITH {_VOTES_CTE}
SELECT reviewer_id, any_value(reviewer_name ORDER BY unix_review_time DESC NULLS LAST, id DESC) AS reviewer_name,
       count(*) AS n_reviews, count(DISTINCT asin) AS n_books, avg(overall) AS mean_rating,
       avg({REVIEW_LENGTH}) AS mean_length,
       coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes, coalesce(sum(total_votes), 0)::BIGINT AS total_votes
FROM voted WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""

AUTHOR_SUMMARY_SQL = f"""
WITH {BOOK_RATINGS},
written AS (
    SELECT DISTINCT lower(trim(name, ' ')) AS author, asin
    FROM (SELECT asin, unnest(string_split(author_names, ',')) AS name FROM book_details)
    WHERE asin IS NOT NULL AND author <> ''),
returners AS (
    SELECT author FROM written JOIN reviews USING (asin)
    WHERE reviewer_id IS NOT NULL GROUP BY author, reviewer_id HAVING count(DISTINCT asin) > 1)
SELECT author, count(DISTINCT asin) AS n_books, count(id) AS n_reviews, avg(overall) AS mean_rating,
       (SELECT count(*) FROM returners WHERE returners.author = written.author) AS returning_readers,
       first(asin ORDER BY ratings.n_reviews DESC NULLS LAST, asin) AS top_asin
FROM written LEFT JOIN reviews USING (asin) LEFT JOIN ratings USING (asin) GROUP BY author"""

CO_REVIEWED_BOOKS_SQL = """
WITH readers AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS n_readers
    FROM (SELECT DISTINCT asin, reviewer_id FROM reviews WHERE reviewer_id IS NOT NULL))
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_shared,
       count(*) / (a.n_readers + b.n_readers - count(*)) AS jaccard
FROM readers a JOIN readers b ON a.reviewer_id = b.reviewer_id AND a.asin < b.asin
GROUP BY a.asin, b.asin, a.n_readers, b.n_readers HAVING count(*) >= 3"""
