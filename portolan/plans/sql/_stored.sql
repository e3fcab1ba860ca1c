reusable AS (
  SELECT c.chunk_id, c.doc_id FROM chunks c JOIN chunk_embeddings e
    ON e.chunk_id = c.chunk_id AND e.text = c.text AND e.model = 'embed-large-v1'
   AND e.embedding IS NOT NULL AND len(e.embedding) = 1024
)
