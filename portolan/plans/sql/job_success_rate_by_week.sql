-- Finished runs, successes and success rate (half up, 1 dp) per job and Monday week.
WITH runs AS (
  SELECT run_id, max(job_id) AS job_id, min(period_start_time) AS first_start,
         arg_max_null(result_state, period_start_time) AS final_state
  FROM job_runs GROUP BY run_id
)
SELECT job_id, CAST(date_trunc('week', first_start) AS DATE) AS week_start,
       count(*) AS n_runs,
       count(*) FILTER (WHERE final_state = 'SUCCEEDED') AS n_succeeded,
       floor((2000 * count(*) FILTER (WHERE final_state = 'SUCCEEDED') + count(*)) / (2 * count(*))) / 10.0
         AS success_rate_pct
FROM runs WHERE final_state IS NOT NULL GROUP BY 1, 2
