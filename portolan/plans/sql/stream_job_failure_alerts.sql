-- Runs whose final slice ends failed or timed out.
SELECT run_id, job_id, run_name, result_state, period_end_time AS failed_at
FROM job_runs WHERE result_state IN ('FAILED', 'TIMED_OUT')
