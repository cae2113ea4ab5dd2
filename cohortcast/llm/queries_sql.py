"""DuckDB reference queries over ``documents`` and ``benchmark`` for the corpus jobs with exactly specified output."""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
        FROM worded WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)
), windows AS (
    SELECT id::VARCHAR AS item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded WHERE is_item AND width > 0
), stretches AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - w + 1)) AS start,
        unnest([array_to_string(words[i:i + w - 1], ' ') FOR i IN generate_series(1, len(words) - w + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width AS w FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id WHERE NOT is_item
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, n_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY source) AS n_pages, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS n,
        regexp_matches(line, '[^ \t\r]') AND n >= 5 AND n / n_pages > 0.02 AS dropped
    FROM lines
), pages AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, pages.text, coalesce(n_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN pages USING (doc_id)
"""

# The columns of ``rule_verdicts`` that don't depend on a document's host.
TEXT_STATISTICS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
        FROM worded
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
