-- uses: replay, silver
-- Per sector, the known region with the lowest completion rate.
WITH r AS (
  SELECT primary_sector, region, count(*) AS n_projects, sum(label) AS closed
  FROM features WHERE region <> 'Unknown' GROUP BY primary_sector, region
)
SELECT primary_sector, region, n_projects, completion_rate_pct FROM (
  SELECT *, floor((2000 * closed + n_projects) / (2 * n_projects)) / 10.0 AS completion_rate_pct,
         row_number() OVER (PARTITION BY primary_sector ORDER BY closed / n_projects, region) AS rn
  FROM r
) WHERE rn = 1
