-- Billed usage per job, month and unit, and the part of runs that ended without success.
WITH final AS (SELECT run_id, arg_max_null(result_state, period_start_time) AS state FROM job_runs GROUP BY run_id),
used AS (
  SELECT b.usage_metadata.job_id AS job_id, CAST(date_trunc('month', b.usage_date) AS DATE) AS month, b.usage_unit,
         b.usage_metadata.job_run_id AS run_id, CAST(b.usage_quantity AS DECIMAL(28, 4)) AS q, f.state
  FROM billing b LEFT JOIN final f ON f.run_id = b.usage_metadata.job_run_id
  WHERE b.usage_metadata.job_id IS NOT NULL
)
SELECT u.job_id, u.month, u.usage_unit, any_value(j.name) AS job_name, count(DISTINCT u.run_id) AS n_runs,
       CAST(sum(u.q) AS DOUBLE) AS quantity,
       CAST(coalesce(sum(u.q) FILTER (WHERE u.state <> 'SUCCEEDED'), 0) AS DOUBLE) AS unsuccessful_quantity
FROM used u LEFT JOIN (SELECT job_id, max(name) AS name FROM jobs GROUP BY job_id) j USING (job_id)
GROUP BY u.job_id, u.month, u.usage_unit
