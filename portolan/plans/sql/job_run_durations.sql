-- The weekly refresh job's timeline rows with whole-second minutes, half up to 1 dp.
SELECT job_id, run_id, run_name, result_state, period_start_time, period_end_time,
       CASE WHEN period_end_time IS NULL THEN NULL
            ELSE floor((20 * (floor(epoch(period_end_time)) - floor(epoch(period_start_time))) + 60) / 120) / 10.0
       END AS duration_mins
FROM job_runs
WHERE job_id = '731904455210386'
