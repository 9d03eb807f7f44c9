"""DuckDB SQL reference implementations of the exactly specified queries in ``queries``. Not designed to scale."""

from rollbook.llm.quality_rules import ABUSIVE_WORDS
from rollbook.llm.tokens import WORD_PATTERN

_TEXTS_SQL = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS w FROM {_TEXTS_SQL}),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(if(len(w) < 5, least(len(w), 1), len(w) - 4)), lambda i: array_to_string(w[i + 1 : i + 5], ' ')
    )) AS shingles FROM words
),
held AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH
texts AS (SELECT doc_id, encode(text) AS bytes, strlen(text) AS n_bytes FROM {_TEXTS_SQL}),
windows AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place,
        unnest(list_transform(range(n_bytes), lambda i: bytes[i + 1 : i + 50])) AS ahead
    FROM texts
),
judged AS (
    SELECT *, octet_length(ahead) = 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM windows
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(ahead[1:1]), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN runs USING (doc_id) GROUP BY doc_id, n_bytes
"""

_RULES_IN_BIT_ORDER = (
    "n_words < 20",
    "100 * n_repeat_words > 30 * n_words",
    "word_chars < 2 * n_words",
    "word_chars > 15 * n_words",
    "5 * n_symbols > n_words",
    "2 * n_dup_lines > len(lines)",
    "100 * len(list_filter(range(1, n_words), lambda i: w[i] = w[i + 1])) > 30 * n_words",
    "len(regexp_extract_all(text, '[A-Z]')) > len(regexp_extract_all(text, '[a-z]'))",
    "2 * len(regexp_extract_all(text, '[0-9]')) > word_chars",
    "100 * len(regexp_extract_all(text, '!')) > 30 * n_words",
    "n_abusive >= 2 AND 500 * n_abusive > n_words",
)

QUALITY_RULES_SQL = f"""
WITH
parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '{WORD_PATTERN}') AS w,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-z\\x{{80}}-\\x{{10FFFF}}]+') AS letter_runs
    FROM {_TEXTS_SQL}
),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 7)) AS place,
        unnest(list_transform(range(len(w) - 7), lambda i: array_to_string(w[i + 1 : i + 8], ' '))) AS eight
    FROM parts
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(8) steps(step) GROUP BY doc_id),
measured AS (
    SELECT *, len(w) AS n_words, len(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words, 0) AS n_repeat_words,
        len(list_filter(letter_runs, lambda run: run IN {ABUSIVE_WORDS})) AS n_abusive
    FROM parts LEFT JOIN covered USING (doc_id)
),
ledger AS (
    SELECT *, {" + ".join(f"({rule})::BIGINT * {1 << bit}" for bit, rule in enumerate(_RULES_IN_BIT_ORDER))} AS bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, bits % 4 > 0 AS base_failed,
    bits = 0 AS kept, bits AS failure_bits, 3 AS policy_version
FROM ledger
"""
