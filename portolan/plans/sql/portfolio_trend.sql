-- uses: replay, silver
-- Commitment in billions per approval year between 1970 and 2026, all-null years as 0.
SELECT CAST(year(approval_date) AS INTEGER) AS approval_year,
       coalesce((2 * CAST(sum(CAST(commitment_usd AS DECIMAL(38,4))) * 10000 AS HUGEINT) * 100 + 10000000000000)
         // 20000000000000 / 100.0, 0.0) AS total_commitment_billions
FROM silver WHERE approval_date IS NOT NULL AND year(approval_date) BETWEEN 1970 AND 2026 GROUP BY 1
