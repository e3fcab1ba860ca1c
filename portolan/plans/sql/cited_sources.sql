-- uses: topk
-- Distinct, sorted project ids of each question's hits.
SELECT question_id, list_sort(list(DISTINCT project_id)) AS sources, CAST(count(DISTINCT project_id) AS INTEGER) AS n_sources
FROM topk GROUP BY question_id
