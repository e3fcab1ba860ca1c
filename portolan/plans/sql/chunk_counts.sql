-- uses: replay, listing, extract
-- Chunks per downloaded report, zero for unreadable and empty files.
SELECT m.doc_id, m.project_id, CAST(count(c.chunk_id) AS BIGINT) AS n_chunks
FROM metadata m LEFT JOIN chunks c USING (doc_id)
GROUP BY m.doc_id, m.project_id
