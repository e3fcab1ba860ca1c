-- uses: replay, silver
-- Top 15 countries by unrounded commitment, known country and commitment only.
WITH c AS (
  SELECT country, sum(CAST(commitment_usd AS DECIMAL(38,4))) AS total
  FROM silver WHERE country IS NOT NULL AND commitment_usd IS NOT NULL GROUP BY country
)
SELECT * FROM (
  SELECT country, (2 * CAST(total * 10000 AS HUGEINT) * 100 + 10000000000000) // 20000000000000 / 100.0 AS commitment_billions,
         CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank
  FROM c
) WHERE rank <= 15
