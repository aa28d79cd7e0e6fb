"""Reference implementations of selected queries in plain DuckDB SQL, without optimisations."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, item_id, text, true FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 13) AS width
    FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, array_to_string(words[first:first + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(first)
), document_windows AS (
    SELECT doc_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda n: {'first': n, 'passage': array_to_string(words[n:n + width - 1], ' ')}
    ), recursive := true)
    FROM worded, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS position
    FROM document_windows JOIN item_windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE NOT is_item
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), linked AS (
    SELECT *, if(strlen(payload) >= 1000 AND page_id < original, original, NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH texts AS (
    SELECT text, row_number() OVER (ORDER BY min(doc_id) NULLS LAST, md5(text)) AS place,
        first(source ORDER BY doc_id NULLS LAST, source) FILTER (source IS NOT NULL) AS site
    FROM documents WHERE text IS NOT NULL GROUP BY text
), lines AS (
    SELECT place, site, number, line,
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, number)
), filled AS (
    SELECT place, number, bare, count(DISTINCT site) OVER (PARTITION BY bare) >= 5 AS is_wide
    FROM lines WHERE bare <> ''
), ends AS (
    SELECT place, number, length(bare) AS size, unnest([left(bare, 32), right(bare, 32)]) AS piece
    FROM filled
), traced AS (
    SELECT place, number, size, min(origin) AS origin
    FROM (SELECT *, min(place) OVER (PARTITION BY piece) AS origin FROM ends) GROUP BY ALL
), borrowed AS (
    SELECT place, origin, sum(size) AS shared FROM traced GROUP BY ALL
), sized AS (
    SELECT place, sum(length(bare)) AS size, bool_and(is_wide) AS is_hollow FROM filled GROUP BY ALL
), related AS (
    SELECT place, is_hollow,
        coalesce(min(origin) FILTER (shared >= 200 AND 3 * shared > 2 * size), place) AS family
    FROM sized JOIN borrowed USING (place) GROUP BY place, is_hollow
), carried AS (
    SELECT * FROM filled JOIN related USING (place) WHERE is_wide
), families AS (
    SELECT bare, count(DISTINCT place) AS n, bool_and(is_hollow) AS all_hollow,
        min(place) FILTER (is_hollow) AS first_hollow
    FROM carried GROUP BY bare, family
), kinds AS (
    SELECT bare, min(first_hollow) AS keeper, max(n) AS copies, sum(n) - max(n) AS rest,
        bool_and(all_hollow) OR copies > rest AND (rest + 1 < 5 OR copies > 2 * rest) AS is_body
    FROM families GROUP BY bare
), removals AS (
    SELECT place, number, true AS is_removed FROM carried JOIN kinds USING (bare)
    QUALIFY NOT is_body
        OR bool_and(is_hollow AND place IS DISTINCT FROM keeper) OVER (PARTITION BY place)
), judged AS (
    SELECT *, is_removed IS NOT NULL AS goes FROM lines LEFT JOIN removals USING (place, number)
), cleaned AS (
    SELECT place, count(*) FILTER (goes) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS remaining
    FROM judged GROUP BY place
)
SELECT doc_id, remaining AS text, lang, source, length(remaining) AS n_chars,
    CAST(coalesce(removed, 0) AS INTEGER) AS n_lines_removed
FROM documents LEFT JOIN texts USING (text) LEFT JOIN cleaned USING (place)
"""
