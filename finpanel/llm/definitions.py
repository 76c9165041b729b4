"""Reference DuckDB SQL over ``documents`` for the queries that do not require a model."""

EXACT_COPY_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY normalised ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size,
    doc_id = keep_id AS kept,
    sha256(normalised) AS text_sha256
FROM texts
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1:i + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(found) AS component_id,
    doc_id = min(found) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BASE_TEXT_STATISTICS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS first_word,
        unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1:i + 3])) AS run
    FROM parts),
covered AS (
    SELECT doc_id, unnest(range(first_word, first_word + 3)) AS word
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT word) AS repeated FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""
