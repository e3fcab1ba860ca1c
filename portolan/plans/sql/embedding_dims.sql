-- The three smallest chunk ids with vector length and text.
SELECT chunk_id, CAST(len(embedding) AS INTEGER) AS dims, text FROM chunk_embeddings ORDER BY chunk_id LIMIT 3
