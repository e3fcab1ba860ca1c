-- The bronze table's history with its parameter and metric maps, newest first.
WITH h AS (
  SELECT version, any_value(operation) AS operation, any_value("timestamp") AS ts, any_value(userName) AS userName,
         any_value(operationParameters) AS operationParameters, any_value(operationMetrics) AS operationMetrics
  FROM table_history WHERE table_name = 'bronze.projects_raw' GROUP BY version
)
SELECT version, operation, ts AS "timestamp", userName, operationParameters, operationMetrics,
       CAST(row_number() OVER (ORDER BY ts DESC, version DESC) AS INTEGER) AS position
FROM h
