-- uses: replay, listing, extract, stored
-- Per document: current chunks, reusable stored vectors, chunks to embed, stale stored rows.
WITH cur AS (SELECT doc_id, count(*) AS n FROM chunks GROUP BY doc_id),
kept AS (SELECT doc_id, count(DISTINCT chunk_id) AS n FROM reusable GROUP BY doc_id),
stored AS (
  SELECT e.doc_id, count(*) FILTER (WHERE r.chunk_id IS NULL) AS n
  FROM chunk_embeddings e LEFT JOIN (SELECT DISTINCT chunk_id FROM reusable) r USING (chunk_id)
  GROUP BY e.doc_id
),
docs AS (SELECT doc_id FROM cur UNION SELECT doc_id FROM chunk_embeddings)
SELECT d.doc_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_current, CAST(coalesce(k.n, 0) AS BIGINT) AS n_kept,
       CAST(coalesce(c.n, 0) - coalesce(k.n, 0) AS BIGINT) AS n_to_embed, CAST(coalesce(s.n, 0) AS BIGINT) AS n_dropped
FROM docs d LEFT JOIN cur c USING (doc_id) LEFT JOIN kept k USING (doc_id) LEFT JOIN stored s USING (doc_id)
