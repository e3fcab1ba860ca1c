-- uses: replay, listing, extract, stored
-- Chunks whose vector is kept, chunks to embed, and stored chunks that no longer exist.
SELECT (SELECT count(DISTINCT chunk_id) FROM reusable) AS n_kept,
       (SELECT count(*) FROM chunks) - (SELECT count(DISTINCT chunk_id) FROM reusable) AS n_embedded,
       (SELECT count(*) FROM chunk_embeddings WHERE chunk_id NOT IN (SELECT chunk_id FROM chunks)) AS n_dropped
