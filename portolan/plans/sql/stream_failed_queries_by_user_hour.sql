-- Statements and failed statements per user and hour over the whole history.
SELECT executed_by, date_trunc('hour', start_time) AS window_start, count(*) AS statements,
       count(*) FILTER (WHERE execution_status = 'FAILED') AS failed
FROM query_history GROUP BY 1, 2
