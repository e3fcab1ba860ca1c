-- uses: topk
-- Each question's passages in rank order under a project header.
SELECT t.question_id, CAST(count(*) AS INTEGER) AS n_passages,
       string_agg('[Project ' || t.project_id || ']' || E'\n' || c.text, E'\n\n---\n\n' ORDER BY t.rank) AS context
FROM topk t JOIN chunk_embeddings c USING (chunk_id)
GROUP BY t.question_id
