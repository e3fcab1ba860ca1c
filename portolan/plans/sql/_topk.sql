q AS (
  SELECT DISTINCT question_id, CAST(coalesce(k, 5) AS INTEGER) AS k, CAST(embedding AS DOUBLE[]) AS v
  FROM questions
  WHERE embedding IS NOT NULL AND question IS NOT NULL
    AND NOT regexp_full_match(question, '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]*')
),
c AS (
  SELECT chunk_id, project_id, CAST(embedding AS DOUBLE[]) AS v FROM chunk_embeddings WHERE embedding IS NOT NULL
),
scored AS (
  SELECT q.question_id, q.k, c.chunk_id, c.project_id,
         list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
  FROM q JOIN c ON len(q.v) = len(c.v)
  WHERE list_dot_product(q.v, q.v) > 0 AND list_dot_product(c.v, c.v) > 0
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank
  FROM scored
),
topk AS (
  SELECT question_id, rank, chunk_id, project_id, score FROM ranked WHERE rank <= k
)
