-- uses: replay, silver
-- Projects approved and commitment in billions per approval year.
SELECT CAST(year(approval_date) AS INTEGER) AS approval_year, count(*) AS projects_approved,
       (2 * CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) * 10000 AS HUGEINT) * 100 + 10000000000000)
         // 20000000000000 / 100.0 AS total_commitment_billions
FROM silver WHERE approval_date IS NOT NULL GROUP BY 1
