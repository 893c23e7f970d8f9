"""DuckDB reference queries that define the expected output of selected corpus jobs."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
               AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM (
        SELECT * FROM windows WHERE len(eight) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
    )
), counts AS (
    SELECT texts.*,
           (SELECT count(DISTINCT covered) FROM repeated r WHERE r.doc_id = texts.doc_id) AS again,
           (SELECT count(*) FROM windows w WHERE w.doc_id = texts.doc_id AND eight[1] = eight[2])
               AS stutters
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, again AS n_repeat_words,
       n_words < 20 OR 100 * again > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_dup_lines <= 60 * len(lines) AND 100 * stutters <= 30 * n_words
           AND 100 * n_symbols <= 25 * n_words
           AND 2 * len(regexp_extract_all(t, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(t, '[0-9]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM counts
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS goes
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
