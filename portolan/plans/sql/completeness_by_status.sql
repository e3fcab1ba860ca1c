-- uses: replay, silver
-- Per non-Closed status: total, with approval date, with commitment.
SELECT status, count(*) AS total, count(approval_date) AS has_approval_date, count(commitment_usd) AS has_commitment
FROM silver WHERE status IS NOT NULL AND status <> 'Closed' GROUP BY status
