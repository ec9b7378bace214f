"""DuckDB reference queries for testing the parts of the corpus queries that can be expressed in SQL."""

# Only A-Z is lowercased, and words are split on ASCII whitespace only.
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, {_WORD_PATTERN_SQL}), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, held_out, n"""

LISTED_URL_RULES_SQL = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

TEXT_COUNTS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM places),
repeated AS (SELECT doc_id, place FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD_PATTERN_SQL}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""
