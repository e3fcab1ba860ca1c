-- The ETL owner's 20 latest statements strictly after the cut-off.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY start_time DESC, statement_id) AS INTEGER) AS rank,
         statement_id, statement_text, executed_by, total_duration_ms, execution_status, start_time
  FROM query_history
  WHERE executed_by = 'etl-owner@corp.example' AND start_time > TIMESTAMP '2026-06-01 00:00:00'
) WHERE rank <= 20
