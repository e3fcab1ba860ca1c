-- One row per run: slices merged, final state of the latest slice, duration in minutes.
SELECT run_id, max(job_id) AS job_id,
       arg_max_null(run_name, period_start_time) AS run_name,
       count(*) AS n_slices,
       min(period_start_time) AS first_start,
       CASE WHEN count(*) = count(period_end_time) THEN max(period_end_time) END AS last_end,
       arg_max_null(result_state, period_start_time) AS final_state,
       CASE WHEN count(*) = count(period_end_time)
            THEN (epoch(max(period_end_time)) - epoch(min(period_start_time))) / 60.0 END AS duration_mins
FROM job_runs GROUP BY run_id
