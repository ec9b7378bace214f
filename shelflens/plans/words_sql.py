"""SQL definitions of the queries in :mod:`shelflens.plans.words`."""

from shelflens.plans.shared_sql import (
    BOOK_GENRES,
    BOOK_SCORES,
    SPLIT_WORDS,
    TERM_COUNTS,
    scored,
)

SPLIT_WORDS_SQL = f"SELECT id, {SPLIT_WORDS} AS words FROM reviews"

EXPLODE_TOKENS_SQL = f"WITH {TERM_COUNTS} SELECT asin, word FROM tokens"

WORD_COUNTS_SQL = (
    f"WITH {TERM_COUNTS} SELECT word, count(*) AS word_count FROM tokens GROUP BY word"
)

TERM_COUNTS_SQL = f"WITH {TERM_COUNTS} SELECT * FROM counts"

TERM_FREQUENCY_SQL = f"""
WITH {BOOK_SCORES}
SELECT asin, word, word_count, document_count, term_frequency FROM scored"""

CORPUS_SIZE_SQL = f"WITH {TERM_COUNTS} SELECT count(*) AS n_documents FROM (SELECT DISTINCT asin FROM tokens)"

DOCUMENT_FREQUENCY_SQL = (
    f"WITH {TERM_COUNTS} SELECT word, count(*) AS doc_freq FROM counts GROUP BY word"
)

WORD_IDF_SQL = (
    f"WITH {BOOK_SCORES} SELECT DISTINCT word, doc_freq, n_documents, idf FROM scored"
)

SCORE_BREAKDOWN_SQL = f"""
WITH {BOOK_SCORES}
SELECT asin, word, word_count, document_count, doc_freq, term_frequency, n_documents, idf, tfidf
FROM scored WHERE asin IS NOT NULL"""

BOOK_SCORES_SQL = f"""
WITH {BOOK_SCORES}
SELECT asin, word, document_count, term_frequency, idf, tfidf FROM scored WHERE asin IS NOT NULL"""

TFIDF_SCORES_SQL = BOOK_SCORES_SQL

COMPRESSED_SCORES_SQL = BOOK_SCORES_SQL

TFIDF_REFRESH_SQL = f"""
WITH corpus AS (
    SELECT asin, review_text FROM reviews
    UNION ALL
    SELECT asin, review_text FROM review_submissions
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM reviews) AND asin IN (SELECT asin FROM books)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submission_id) = 1),
counts AS (
    SELECT asin, word, count(*) AS word_count
    FROM (SELECT asin, unnest({SPLIT_WORDS}) AS word FROM corpus) GROUP BY ALL),
{scored("asin")}
SELECT asin, word, word_count, tfidf FROM scored WHERE asin IS NOT NULL"""

REVIEW_TFIDF_SQL = f"""
WITH counts AS (
    SELECT id, word, count(*) AS word_count FROM (SELECT id, unnest({SPLIT_WORDS}) AS word FROM reviews) GROUP BY ALL),
{scored("id")}
SELECT id, word, term_frequency, idf, tfidf FROM scored"""

TOP_TERM_COUNTS_SQL = f"""
WITH {BOOK_SCORES}
SELECT row_number() OVER (ORDER BY word_count DESC, asin NULLS LAST, word)::INT AS place,
       asin, word, word_count, document_count, term_frequency
FROM scored QUALIFY place <= 20"""

TOP_IDF_SQL = f"""
WITH {BOOK_SCORES}
SELECT row_number() OVER (ORDER BY idf DESC, asin NULLS LAST, word)::INT AS place, word, asin, idf
FROM scored QUALIFY place <= 20"""

LOWEST_TFIDF_SQL = f"""
WITH {BOOK_SCORES}
SELECT row_number() OVER (ORDER BY round(tfidf, 12), asin, word)::INT AS place, asin, word, tfidf
FROM scored WHERE asin IS NOT NULL QUALIFY place <= 20"""

BOOK_KEYWORDS_SQL = f"""
WITH {BOOK_SCORES}
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY round(tfidf, 12) DESC, word)::INT AS place, word, tfidf
FROM scored WHERE asin IS NOT NULL AND word <> '' AND tfidf > 0 QUALIFY place <= 10"""

GENRE_KEYWORDS_SQL = f"""
WITH {BOOK_GENRES},
counts AS (
    SELECT genre, word, count(*) AS word_count
    FROM (SELECT genre, unnest({SPLIT_WORDS}) AS word
          FROM reviews JOIN (SELECT DISTINCT asin, genre FROM book_genres) USING (asin))
    GROUP BY ALL),
{scored("genre")}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(tfidf, 12) DESC, word)::INT AS place,
       word, word_count, tfidf
FROM scored WHERE word <> '' AND tfidf > 0 QUALIFY place <= 25"""

RATING_WORD_CONTRAST_SQL = f"""
WITH rated AS (SELECT * FROM reviews WHERE review_text IS NOT NULL AND overall IN (1, 2, 4, 5)),
tallies AS (
    SELECT word, count(DISTINCT id) FILTER (overall > 3) AS n_good, count(DISTINCT id) FILTER (overall < 3) AS n_bad
    FROM (SELECT id, overall, unnest({SPLIT_WORDS}) AS word FROM rated) GROUP BY word)
SELECT *, ((n_good + 1) / (SELECT count(*) + 2 FROM rated WHERE overall > 3))
          / ((n_bad + 1) / (SELECT count(*) + 2 FROM rated WHERE overall < 3)) AS good_ratio
FROM tallies WHERE word <> '' AND n_good + n_bad >= 20"""

REVIEW_PHRASES_SQL = f"""
WITH neighbours AS (
    SELECT asin, unnest(run) AS first_word, unnest(run[2:]) AS second_word
    FROM (SELECT asin, {SPLIT_WORDS} AS run FROM reviews)),
pairs AS (
    SELECT first_word, second_word, count(*) AS n_pairs, count(DISTINCT asin) AS n_books
    FROM neighbours WHERE first_word <> '' AND second_word <> '' GROUP BY ALL)
SELECT *, n_pairs * sum(n_pairs) OVER ()
          / (sum(n_pairs) OVER (PARTITION BY first_word) * sum(n_pairs) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY n_pairs >= 10"""
