-- Bronze, silver and gold history in one newest-first list.
WITH h AS (
  SELECT table_name, version, any_value(operation) AS operation, any_value("timestamp") AS ts,
         any_value(userName) AS userName
  FROM table_history
  WHERE table_name IN ('bronze.projects_raw', 'silver.projects', 'gold.commitments_by_sector')
  GROUP BY table_name, version
), l AS (
  SELECT CASE table_name WHEN 'bronze.projects_raw' THEN 'bronze' WHEN 'silver.projects' THEN 'silver'
              ELSE 'gold' END AS layer, version, operation, ts, userName FROM h
)
SELECT layer, version, operation, ts AS "timestamp", userName,
       CAST(row_number() OVER (ORDER BY ts DESC, layer, version DESC) AS INTEGER) AS position
FROM l
