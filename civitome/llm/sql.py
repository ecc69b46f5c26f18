"""DuckDB equivalents of the reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LINES = """
    SELECT doc_id, source, hash(text) AS content, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)"""

QUALITY_VERDICTS = f"""
WITH worded AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format(text="text")} AS words FROM documents),
lines AS (
    SELECT *, {_WORDS.format(text="regexp_replace(lower(line), '[0-9]+', '0', 'g')")} AS normalised
    FROM ({_LINES}) WHERE len(normalised) > 0),
hosts AS (SELECT source, count(DISTINCT content) AS n FROM lines GROUP BY source),
boilerplate AS (
    SELECT lines.source, normalised FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    GROUP BY lines.source, normalised, n HAVING count(DISTINCT content) > greatest(5, least(n * 0.01, 200))),
per_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(b.normalised) AS n_lines, sum(len(b.normalised)) AS n_words
    FROM lines LEFT JOIN boilerplate b ON lines.source IS NOT DISTINCT FROM b.source AND lines.normalised = b.normalised
    GROUP BY doc_id),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n
    FROM (SELECT * FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) steps(back)
    GROUP BY doc_id),
signals AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words, coalesce(n_lines, 0) AS n_boilerplate_lines,
           coalesce(per_line.n_words, 0)::BIGINT AS n_boilerplate_words
    FROM worded LEFT JOIN per_line USING (doc_id) LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_boilerplate_words > 0 AND n_words - n_boilerplate_words < greatest(10, 0.2 * n_words) AS depleted
    FROM signals)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_boilerplate_lines, n_boilerplate_words
FROM judged"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT *, regexp_replace({_ASCII_LOWER.format(text="line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM ({_LINES})),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS is_dropped FROM lines LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER.format(text="text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 3 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place >= least(n, 4)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b, 2 * shared.n = one.n + other.n AS is_same
    FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * shared.n >= 85 * (one.n + other.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_same), doc_id) AS representative_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
