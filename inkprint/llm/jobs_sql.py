"""DuckDB reference queries for expected job output, run on views named after the input tables."""

EXACT_DUPLICATES = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       text_sha256
FROM hashed
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           regexp_split_to_array(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS gaps
    FROM (SELECT *, translate(coalesce(text, ''),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS lowered FROM texts)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, place, word,
           sum(length(gap) + length(word)) OVER (PARTITION BY doc_id ORDER BY place) AS ends_at,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onwards
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place,
                 unnest(words) AS word, unnest(gaps) AS gap
          FROM split WHERE item_id IS NULL)
    WHERE word IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS n FROM places)
    JOIN item_windows ON phrase = onwards[1 : n]
), runs AS (
    SELECT doc_id, count(*) AS n_hit,
           min(ends_at - length(word)) AS starts_at, max(ends_at) AS ends_at
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
          FROM places SEMI JOIN hits USING (doc_id, place))
    GROUP BY doc_id, run
), covered AS (
    SELECT doc_id, sum(n_hit)::BIGINT AS n_hit,
           string_agg(starts_at || ':' || ends_at, ',' ORDER BY starts_at) AS spans
    FROM runs
    GROUP BY doc_id
), items AS (
    SELECT doc_id, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT DISTINCT doc_id, item_id FROM hits)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       covered.n_hit IS NOT NULL AS contaminated,
       coalesce(spans, '') AS spans
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN items USING (doc_id)
WHERE item_id IS NULL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex_digest, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) % 32
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM hashed
"""
