"""DuckDB reference queries used in tests, covering the corpus query results expressible in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LINES = "string_split(coalesce(text, ''), chr(10))"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

REPEATED_LINE_REMOVAL = f"""
WITH lines AS (
    SELECT doc_id, unnest({_LINES}) AS line, generate_subscripts({_LINES}, 1) AS number
    FROM documents
), keyed AS (
    SELECT *, {_LOWER.format(_STRIPPED_LINE)} AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           list_filter({_LINES}, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS phrase
    FROM split
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeats FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, {_LOWER.format(f"unnest(list_append({_WORDS}, ''))")} AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
