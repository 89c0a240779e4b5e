"""DuckDB equivalents of the jobs in ``queries`` that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_CASE_FOLD_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_FOLDED_TEXT = f"translate(coalesce(text, ''), {_CASE_FOLD_ARGS})"

URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASE_FOLD_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage FROM placed
), starts AS (
    SELECT *, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
    FROM windows
), judged AS (
    SELECT doc_id, word, place,
           bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_gone), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, {_TERM_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_FOLDED_TEXT}, {_TERM_PATTERN}) AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), wanted AS (
    SELECT item_id, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM items
), present AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS onward
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM present JOIN wanted ON onward[1] = phrase[1] AND onward[1 : len(phrase)] = phrase
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, {_WORD_PATTERN}) AS words FROM documents)
), members AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, n_shingles, doc_id AS one FROM sets
    UNION
    SELECT doc_id, n_shingles, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id, n_shingles
"""
