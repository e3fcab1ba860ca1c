-- Answered, failed and judged questions per run, and golden questions left unanswered.
WITH golden AS (SELECT DISTINCT question_id FROM questions WHERE reference_answer IS NOT NULL),
answered AS (SELECT DISTINCT run_name, question_id FROM model_replies WHERE kind = 'answer' AND reply IS NOT NULL),
per_run AS (
  SELECT run_name,
         count(DISTINCT question_id) FILTER (WHERE kind = 'answer' AND reply IS NOT NULL) AS n_answered,
         count(*) FILTER (WHERE kind = 'answer' AND reply IS NULL) AS n_failed,
         count(DISTINCT question_id) FILTER (WHERE kind = 'judge') AS n_judged
  FROM model_replies GROUP BY run_name
)
SELECT p.run_name, n_answered, n_failed, n_judged,
       (SELECT count(*) FROM golden)
         - (SELECT count(*) FROM answered a JOIN golden g USING (question_id) WHERE a.run_name = p.run_name)
         AS golden_missing
FROM per_run p
