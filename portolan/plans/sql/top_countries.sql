-- uses: replay, silver
-- Top 15 countries by commitment in billions, ranked on the rounded value.
WITH c AS (
  SELECT country, count(*) AS projects,
         CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) * 10000 AS HUGEINT) AS units
  FROM silver WHERE country IS NOT NULL GROUP BY country
), r AS (
  SELECT country, projects, (2 * units * 100 + 10000000000000) // 20000000000000 / 100.0 AS total_commitment_billions FROM c
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_commitment_billions DESC NULLS LAST, country) AS INTEGER) AS rank FROM r
) WHERE rank <= 15
