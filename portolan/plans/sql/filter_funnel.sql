-- uses: replay, silver
-- Class counts after each feature-build step, absent classes as zero.
WITH classes(stage, class, ord) AS (
  VALUES ('status_filter', 'Closed', 1), ('status_filter', 'Dropped', 1),
         ('features', '1', 2), ('features', '0', 2),
         ('commitment_drop', '1', 3), ('commitment_drop', '0', 3),
         ('saved', '1', 4), ('saved', '0', 4)
),
kept AS (SELECT * FROM silver WHERE status IN ('Closed', 'Dropped')),
observed AS (
  SELECT 'status_filter' AS stage, status AS class FROM kept
  UNION ALL SELECT 'features', CASE WHEN status = 'Closed' THEN '1' ELSE '0' END FROM kept
  UNION ALL SELECT 'commitment_drop', CASE WHEN status = 'Closed' THEN '1' ELSE '0' END FROM kept WHERE commitment_usd IS NOT NULL
  UNION ALL SELECT 'saved', CAST(label AS VARCHAR) FROM features
)
SELECT c.stage, c.class, CAST(count(o.class) AS BIGINT) AS n
FROM classes c LEFT JOIN observed o ON o.stage = c.stage AND o.class = c.class
GROUP BY c.stage, c.class
