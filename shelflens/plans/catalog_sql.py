"""SQL definitions of the queries in :mod:`shelflens.plans.catalog`."""

from shelflens.plans.shared_sql import (
    BOOK_GENRES,
    BOOK_RATINGS,
    BOOK_SCORES,
    LATEST_BOOKS,
    ENRICHED_BOOKS,
)

SEARCH_BY_TITLE_SQL = f"WITH {ENRICHED_BOOKS} SELECT oid, asin, title FROM served WHERE contains(lower(title), 'night')"

SEARCH_BY_AUTHOR_SQL = """
SELECT b.oid, asin, title, arg_max(author_names, d.oid) AS author_names
FROM books b JOIN book_details d USING (asin) WHERE contains(lower(author_names), 'vel') GROUP BY ALL"""

SEARCH_REPLAY_SQL = f"""
WITH {ENRICHED_BOOKS},
searches AS (
    SELECT 'title' AS search_field, request[19:] AS typed FROM request_logs WHERE request ^@ 'GET /search?title='
    UNION ALL SELECT 'author', request[20:] FROM request_logs WHERE request ^@ 'GET /search?author='),
terms AS (SELECT search_field, lower(trim(typed, ' ')) AS term, count(*) AS n_searches FROM searches GROUP BY ALL),
texts AS (
    SELECT 'title' AS field, oid, lower(title) AS text FROM served
    UNION ALL SELECT 'author', b.oid, lower(author_names) FROM books b JOIN book_details USING (asin))
SELECT search_field, term, n_searches, count(DISTINCT oid) AS n_matches
FROM terms LEFT JOIN texts ON field = search_field AND contains(text, term) WHERE term <> '' GROUP BY ALL"""

RANKED_REVIEW_SEARCH_SQL = f"""
WITH {BOOK_SCORES},
terms AS (
    SELECT *, count(*) OVER (PARTITION BY query_text) AS n_terms
    FROM (SELECT DISTINCT request[19:] AS query_text, unnest(string_split(request[19:], ' ')) AS word
          FROM request_logs WHERE request ^@ 'GET /search?title=')
    WHERE word <> ''),
matches AS (
    SELECT query_text, asin, sum(tfidf) AS score FROM terms JOIN scored USING (word)
    WHERE asin IS NOT NULL GROUP BY query_text, asin, n_terms HAVING count(*) = n_terms)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY round(score, 9) DESC, asin)::INT AS place,
       asin, score
FROM matches QUALIFY place <= 10"""

FILTER_BY_CATEGORY_SQL = """
SELECT oid, asin, title, price FROM books
WHERE oid IN (SELECT oid FROM (SELECT oid, unnest(categories, recursive := true) AS name FROM books)
              WHERE name = 'Mystery')"""

FILTER_BY_RATING_SQL = f"""
WITH {BOOK_RATINGS}
SELECT oid, asin, title, n_ratings, mean_rating
FROM books JOIN ratings USING (asin) WHERE mean_rating BETWEEN 4 AND 5"""

SORT_BY_REVIEWS_SQL = f"""
WITH {BOOK_RATINGS}
SELECT *, row_number() OVER (ORDER BY n_reviews DESC, mean_rating DESC NULLS LAST, asin NULLS LAST, oid) AS place
FROM (SELECT oid, asin, coalesce(n_reviews, 0) AS n_reviews, mean_rating FROM books LEFT JOIN ratings USING (asin))"""

SORT_BY_GENRE_SQL = f"""
WITH {BOOK_GENRES}
SELECT oid, genre, b.asin, title, row_number() OVER (ORDER BY genre, b.asin NULLS LAST, oid) AS place
FROM books b JOIN book_genres USING (oid)"""

GENRE_SHELVES_SQL = f"""
WITH {ENRICHED_BOOKS}, {LATEST_BOOKS}, {BOOK_GENRES}, {BOOK_RATINGS}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_reviews DESC, mean_rating DESC, asin)::INT AS place,
       asin, title, author_names, n_reviews, mean_rating
FROM served JOIN book_genres USING (oid, asin) JOIN ratings USING (asin)
WHERE oid IN (SELECT oid FROM newest_books) AND mean_rating >= 4 QUALIFY place <= 20"""

CATEGORY_ROLLUP_SQL = f"""
WITH {LATEST_BOOKS},
steps AS (
    SELECT asin, price, path, unnest(range(1, len(path) + 1))::INT AS depth
    FROM (SELECT asin, price, unnest(categories) AS path FROM newest_books)),
members AS (
    SELECT DISTINCT array_to_string(path[:depth], ' > ') AS node_path, depth, asin, price
    FROM steps WHERE list_count(path[:depth]) = depth),
reviewed AS (
    SELECT node_path, depth, count(id) AS n_reviews, avg(overall) AS mean_rating
    FROM members LEFT JOIN reviews USING (asin) GROUP BY ALL)
SELECT node_path, depth, count(*) AS n_books, n_reviews, mean_rating,
       avg(price) FILTER (isfinite(price) AND price > 0) AS mean_price
FROM members JOIN reviewed USING (node_path, depth) GROUP BY ALL"""

DUPLICATE_EDITIONS_SQL = f"""
WITH {BOOK_RATINGS},
editions AS (
    SELECT asin, trim(regexp_replace(lower(book_title), ' +', ' ', 'g'), ' ') AS title,
           trim(regexp_replace(lower(author_names), ' +', ' ', 'g'), ' ') AS authors
    FROM book_details WHERE asin IS NOT NULL AND title <> '' AND authors <> ''
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY oid DESC) = 1)
SELECT asin, min(asin) OVER same_work AS work_asin, count(*) OVER same_work AS n_editions,
       sum(coalesce(n_reviews, 0)) OVER same_work::BIGINT AS work_reviews
FROM editions LEFT JOIN ratings USING (asin) WINDOW same_work AS (PARTITION BY title, authors) QUALIFY n_editions > 1"""

MISSING_DETAILS_WORKLIST_SQL = f"""
WITH {ENRICHED_BOOKS},
needs AS (
    SELECT asin, count(title) = 0 AS needs_title, count(author_names) = 0 AS needs_authors
    FROM served WHERE asin IS NOT NULL GROUP BY asin)
SELECT *, (SELECT count(*) FROM book_pages p WHERE p.asin = needs.asin) AS attempts,
       (SELECT max(fetched_at) AT TIME ZONE 'UTC' FROM book_pages p WHERE p.asin = needs.asin) AS last_fetched_at,
       (SELECT count(*) FROM reviews r WHERE r.asin = needs.asin) AS n_reviews
FROM needs WHERE needs_title OR needs_authors"""

STORE_AUDIT_SQL = """
WITH r AS (
    SELECT *, EXISTS (FROM books WHERE books.asin = reviews.asin) AS listed,
           row_number() OVER (PARTITION BY asin, reviewer_id ORDER BY id) AS nth FROM reviews),
b AS (
    SELECT *, EXISTS (FROM reviews WHERE books.asin = reviews.asin) AS reviewed,
           row_number() OVER (PARTITION BY asin ORDER BY oid) AS nth FROM books),
d AS (SELECT EXISTS (FROM books WHERE books.asin = book_details.asin) AS listed FROM book_details)
SELECT 'review_no_asin' AS check_name, count(*) AS n_rows, count(*) FILTER (asin IS NULL) AS n_failed FROM r
UNION ALL SELECT 'review_unknown_book', count(*), count(asin) FILTER (NOT listed) FROM r
UNION ALL SELECT 'review_bad_rating', count(*), count(*) FILTER (coalesce(overall, 0) NOT BETWEEN 1 AND 5) FROM r
UNION ALL SELECT 'review_no_text', count(*), count(*) FILTER (coalesce(review_text, '') = '') FROM r
UNION ALL SELECT 'review_repeated', count(*), count(asin) FILTER (nth > 1 AND reviewer_id IS NOT NULL) FROM r
UNION ALL SELECT 'book_no_asin', count(*), count(*) FILTER (asin IS NULL) FROM b
UNION ALL SELECT 'book_repeated', count(*), count(asin) FILTER (nth > 1) FROM b
UNION ALL SELECT 'book_no_price', count(*), count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) FROM b
UNION ALL SELECT 'book_unreviewed', count(*), count(*) FILTER (NOT reviewed) FROM b
UNION ALL SELECT 'detail_unknown_book', count(*), count(*) FILTER (NOT listed) FROM d"""

DOUBLE_POSTS_SQL = """
SELECT a.id, reviewer_id, asin, min(b.id) AS original_id
FROM reviews a JOIN reviews b USING (reviewer_id, asin, review_text) WHERE b.id < a.id GROUP BY ALL"""

MISFILED_REVIEWS_SQL = """
SELECT r.asin, min(b.asin) AS catalog_asin, count(DISTINCT id) AS n_reviews
FROM reviews r JOIN books b ON upper(trim(r.asin, ' ')) = upper(trim(b.asin, ' '))
GROUP BY r.asin HAVING count(DISTINCT b.asin) = 1 AND catalog_asin <> r.asin"""

PREVIEW_REVIEWS_SQL = "SELECT row_number() OVER (ORDER BY id)::INT AS place, * FROM reviews QUALIFY place <= 20"
