-- Finished task runs of the weekly refresh job with mean and max minutes per task.
WITH t AS (
  SELECT run_id, task_key, min(period_start_time) AS s, max(period_end_time) AS e,
         count(*) - count(period_end_time) AS open_slices
  FROM task_runs WHERE job_id = '731904455210386' GROUP BY run_id, task_key
)
SELECT task_key, count(*) AS n_runs, avg((epoch(e) - epoch(s)) / 60.0) AS mean_minutes,
       max((epoch(e) - epoch(s)) / 60.0) AS max_minutes
FROM t WHERE open_slices = 0 GROUP BY task_key
