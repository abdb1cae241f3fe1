-- The result of queries.balanced_shards, from one running sum over all documents, for DuckDB. It has no crc32.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()) AS shard FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
