"""SQL definitions of the queries in :mod:`shelflens.plans.ingest` that need no parser for quotes or relaxed JSON."""

from shelflens.plans.shared_sql import BOOK_SCORES, PEARSON, POINTS

SCAN_REVIEWS_TSV_SQL = r"""
WITH lines AS (SELECT file_name, string_split(raw_text, chr(9)) AS pieces FROM review_tsv WHERE raw_text <> ''),
fields AS (
    SELECT file_name,
           CASE WHEN len(pieces) = 10 THEN list_transform(pieces, lambda p: nullif(nullif(p, ''), 'null')) END AS f,
           list_transform(f, lambda p: regexp_extract(p, '^-?\d+$')) AS digits
    FROM lines)
SELECT file_name, f IS NULL AS is_corrupt, try_cast(digits[1] AS BIGINT) AS id, f[2] AS asin, f[3] AS helpful,
       try_cast(digits[4] AS INT) AS overall, f[5] AS review_text, f[6] AS review_time, f[7] AS reviewer_id,
       f[8] AS reviewer_name, f[9] AS summary, try_cast(digits[10] AS INT) AS unix_review_time
FROM fields"""

EXPORT_REVIEWS_TSV_SQL = "SELECT * FROM reviews"

EXPORT_BOOKS_JSONL_SQL = """
SELECT oid, asin, title, description, price, im_url, brand, categories, related.also_bought, related.also_viewed,
       related.bought_together, related.buy_after_viewing, list_min(map_values(sales_rank)) AS best_rank
FROM books"""

BOOK_DOCUMENTS_SQL = """
SELECT oid AS _id, asin, title, description, price, im_url AS "imUrl", brand, categories FROM books"""

RUN_ANALYTICS_SQL = f"""
WITH {BOOK_SCORES}, {POINTS}
SELECT (SELECT count(asin) FROM scored) AS score_rows,
       (SELECT sum(tfidf) FROM scored WHERE asin IS NOT NULL) AS tfidf_sum, count(*) AS n_points, {PEARSON} AS r
FROM points"""
