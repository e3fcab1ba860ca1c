-- uses: replay, silver
-- Three largest sectors by commitment per known region.
WITH g AS (
  SELECT region, primary_sector, CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) AS DOUBLE) AS total_commitment_usd,
         count(*) AS project_count
  FROM silver GROUP BY region, primary_sector
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_commitment_usd DESC NULLS LAST, primary_sector) AS INTEGER) AS rank
  FROM g WHERE region IS NOT NULL AND primary_sector IS NOT NULL
) WHERE rank <= 3
