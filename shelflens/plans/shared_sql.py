"""Common table expressions (CTEs) shared by the SQL query definitions."""

SPLIT_WORDS = r"regexp_split_to_array(review_text, '[ \t-\r]+')"
REVIEW_LENGTH = "len(string_split(coalesce(review_text, ' '), ' '))"

TERM_COUNTS = f"""
tokens AS (SELECT id, asin, unnest({SPLIT_WORDS}) AS word FROM reviews),
counts AS (SELECT asin, word, count(*) AS word_count FROM tokens GROUP BY ALL)"""


def scored(document_col: str) -> str:
    """Build the ``scored`` CTE, which adds TF-IDF columns to ``counts``. Null keys count as one document."""
    return f"""
scored AS (
    SELECT *, word_count / document_count AS term_frequency, ln(n_documents / doc_freq) AS idf,
           word_count / document_count * ln(n_documents / doc_freq) AS tfidf
    FROM (SELECT *, sum(word_count) OVER (PARTITION BY {document_col})::BIGINT AS document_count,
                 count(*) OVER (PARTITION BY word) AS doc_freq,
                 (SELECT count(*) FROM (SELECT DISTINCT {document_col} FROM counts)) AS n_documents
          FROM counts))"""


BOOK_SCORES = f"{TERM_COUNTS},{scored('asin')}"

POINTS = f"""
lengths AS (SELECT asin, count(*) AS n_reviews, avg({REVIEW_LENGTH}) AS y FROM reviews GROUP BY asin),
priced AS (SELECT oid, asin, categories, price::FLOAT::DOUBLE AS x FROM books WHERE isfinite(price) AND price > 0),
points AS (SELECT * FROM priced JOIN lengths USING (asin))"""

PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

BOOK_GENRES = """
book_genres AS (
    SELECT DISTINCT oid, asin, path[-1] AS genre
    FROM (SELECT oid, asin, unnest(categories) AS path FROM books) WHERE path[-1] IS NOT NULL)"""

LATEST_BOOKS = """
newest_books AS (
    SELECT * FROM books WHERE asin IS NOT NULL QUALIFY row_number() OVER (PARTITION BY asin ORDER BY oid DESC) = 1)"""

LATEST_DETAILS = """
newest_details AS (
    SELECT asin, arg_max(book_title, oid) FILTER (trim(book_title, ' ') <> '') AS book_title,
           arg_max(author_names, oid) FILTER (trim(author_names, ' ') <> '') AS author_names
    FROM book_details WHERE asin IS NOT NULL GROUP BY asin)"""

ENRICHED_BOOKS = f"""{LATEST_DETAILS},
served AS (
    SELECT oid, asin, CASE WHEN trim(books.title, ' ') <> '' THEN books.title ELSE book_title END AS title,
           CASE WHEN trim(books.title, ' ') <> '' THEN 'books'
                WHEN book_title IS NOT NULL THEN 'details' ELSE 'none' END AS title_source,
           author_names, price
    FROM books LEFT JOIN newest_details USING (asin))"""

BOOK_RATINGS = """
ratings AS (
    SELECT asin, count(*) AS n_reviews, count(overall) AS n_ratings, avg(overall::DOUBLE) AS mean_rating
    FROM reviews GROUP BY asin)"""

TIMED_LOGS = r"""
logs AS (
    SELECT *,
           CASE WHEN regexp_full_match(logged_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') END AS requested_at,
           CASE WHEN request LIKE 'GET /book/_%' THEN request[11:] END AS viewed,
           regexp_full_match(response, '5\d\d') AS is_server_error
    FROM request_logs)"""
