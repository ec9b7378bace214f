"""SQL definitions of the queries in :mod:`shelflens.plans.upkeep` that do not parse relaxed JSON."""

from shelflens.plans.shared_sql import LATEST_DETAILS, ENRICHED_BOOKS

_EXTRACTED_CTE = r"""
page_texts AS (
    SELECT *, list_transform(
        [regexp_extract(html, '(?s)<span id="book-title">(.*?)</span>', 1)]
            || regexp_extract_all(html, '(?s)<a class="author"[^>]*>(.*?)</a>', 1),
        lambda text: text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                         .replace('&amp;', '&').regexp_replace('[ \t-\r]+', ' ', 'g').trim(' ')) AS texts
    FROM book_pages WHERE http_status = 200 AND html IS NOT NULL),
extracted AS (
    SELECT page_id, asin, fetched_at, nullif(texts[1], '') AS book_title,
           nullif(array_to_string(list_filter(texts[2:], lambda text: text <> ''), ', '), '') AS author_names
    FROM page_texts)"""

ADD_BOOKS_SQL = """
WITH judged AS (
    SELECT *, CASE WHEN coalesce(trim(asin, ' '), '') = '' THEN 'no_asin'
                   WHEN asin IN (SELECT asin FROM books) THEN 'known'
                   WHEN submission_id > min(submission_id) OVER (PARTITION BY asin) THEN 'duplicate'
                   ELSE 'added' END AS status
    FROM (SELECT DISTINCT submission_id, asin, title, price FROM book_submissions)),
afterwards AS (SELECT asin FROM books UNION ALL SELECT asin FROM judged WHERE status = 'added')
SELECT *, (SELECT count(*) FROM afterwards WHERE afterwards.asin = judged.asin) AS stored_rows FROM judged"""

ADD_REVIEWS_SQL = """
WITH screened AS (
    SELECT DISTINCT submission_id, id, asin,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN NOT EXISTS (FROM books WHERE books.asin = review_submissions.asin) THEN 'unknown_book'
                WHEN id IN (SELECT id FROM reviews) THEN 'known_id' END AS defect
    FROM review_submissions),
judged AS (
    SELECT submission_id, id, asin,
           coalesce(defect, if(submission_id > min(submission_id) OVER (PARTITION BY id, defect), 'duplicate', 'added'))
               AS status
    FROM screened),
afterwards AS (SELECT asin FROM reviews UNION ALL SELECT asin FROM judged WHERE status = 'added')
SELECT *, (SELECT count(*) FROM afterwards WHERE afterwards.asin = judged.asin) AS stored_reviews FROM judged"""

BACKFILL_BOOK_DETAILS_SQL = f"WITH {ENRICHED_BOOKS} SELECT * FROM served"

EXTRACT_BOOK_DETAILS_SQL = f"""
WITH {_EXTRACTED_CTE}
SELECT p.page_id, p.asin,
       CASE WHEN e.page_id IS NULL THEN 'failed'
            WHEN book_title IS NULL AND author_names IS NULL THEN 'no_details' ELSE 'parsed' END AS status,
       book_title, author_names
FROM book_pages p LEFT JOIN extracted e ON e.page_id = p.page_id"""

MERGE_SCRAPED_DETAILS_SQL = f"""
WITH {_EXTRACTED_CTE}, {LATEST_DETAILS},
updates AS (
    SELECT asin, any_value(book_title ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS book_title,
           any_value(author_names ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS author_names
    FROM extracted WHERE asin IS NOT NULL AND coalesce(book_title, author_names) IS NOT NULL GROUP BY asin)
SELECT asin, coalesce(u.book_title, t.book_title) AS book_title,
       coalesce(u.author_names, t.author_names) AS author_names,
       CASE WHEN t.asin IS NULL THEN 'inserted'
            WHEN coalesce(u.book_title, t.book_title) IS DISTINCT FROM t.book_title
              OR coalesce(u.author_names, t.author_names) IS DISTINCT FROM t.author_names THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM newest_details t FULL JOIN updates u USING (asin)"""
