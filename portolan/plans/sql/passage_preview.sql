-- uses: topk
-- Retrieved passages with rounded score and the first 400 characters.
SELECT t.question_id, t.rank, t.project_id, round(t.score, 3) AS score_3dp, substring(c.text, 1, 400) AS preview
FROM topk t JOIN chunk_embeddings c USING (chunk_id)
