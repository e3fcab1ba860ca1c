-- The refresh task that was running when each table version was written.
WITH runs AS (
  SELECT run_id, task_key, min(period_start_time) AS began,
         CASE WHEN count(*) = count(period_end_time) THEN max(period_end_time) END AS ended
  FROM task_runs WHERE job_id = '731904455210386' GROUP BY run_id, task_key
)
SELECT h.table_name, h.version, h.timestamp, h.userName, h.operation, r.run_id, r.task_key
FROM table_history h LEFT JOIN runs r ON r.began <= h.timestamp AND (r.ended IS NULL OR h.timestamp < r.ended)
QUALIFY row_number() OVER (PARTITION BY h.table_name, h.version ORDER BY r.began DESC NULLS LAST, r.run_id DESC, r.task_key DESC) = 1
