-- uses: replay, silver
-- Social Protection: completion and mean commitment per known region, worst first.
WITH r AS (
  SELECT region, count(*) AS n_projects, sum(label) AS closed,
         CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) * 10000 AS HUGEINT) AS units
  FROM features WHERE primary_sector = 'Social Protection' AND region <> 'Unknown' GROUP BY region
)
SELECT region, n_projects, floor((2000 * closed + n_projects) / (2 * n_projects)) / 10.0 AS completion_rate_pct,
       (2 * units * 10 + n_projects * 10000000000) // (2 * n_projects * 10000000000) / 10.0 AS avg_commitment_musd,
       CAST(row_number() OVER (ORDER BY closed / n_projects, region) AS INTEGER) AS rank
FROM r
