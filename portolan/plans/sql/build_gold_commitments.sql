-- uses: replay, silver
-- Total commitment and project count per (region, sector), nulls as values.
SELECT region, primary_sector, CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) AS DOUBLE) AS total_commitment_usd,
       count(*) AS project_count
FROM silver GROUP BY region, primary_sector
