-- uses: topk
-- Project ids cited by each logged answer, and those that were not retrieved for its question.
WITH sources AS (SELECT question_id, list(DISTINCT project_id) AS ids FROM topk GROUP BY question_id),
answers AS (
  SELECT reply_id, question_id, run_name, list_sort(list_distinct(list_filter(
           string_split_regex(reply, '[^A-Za-z0-9]+'), lambda x: regexp_full_match(x, 'P[0-9]+')))) AS cited
  FROM model_replies WHERE kind = 'answer' AND reply IS NOT NULL
)
SELECT reply_id, question_id, run_name, cited,
       CASE WHEN ids IS NOT NULL THEN list_filter(cited, lambda x: NOT list_contains(ids, x)) END AS unsupported,
       CASE WHEN ids IS NOT NULL THEN len(cited) > 0 AND list_has_all(ids, cited) END AS grounded
FROM answers LEFT JOIN sources USING (question_id)
