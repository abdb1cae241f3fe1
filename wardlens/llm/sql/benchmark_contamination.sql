-- The result of queries.benchmark_contamination, from a join of all windows, for DuckDB.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size,
           unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS run
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, document.place + unnest(range(document.size)) AS position
    FROM windows AS document JOIN windows AS item USING (run)
    WHERE item.is_item AND NOT document.is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
