latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY fetched_at DESC, page_offset DESC) AS rn FROM bronze
  ) WHERE rn = 1
),
silver AS (
  SELECT project_id, project_name, countryshortname AS country, regionname AS region, sector_name AS primary_sector,
         lendinginstr AS lending_instrument, status,
         CASE WHEN regexp_full_match(boardapprovaldate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN CAST(try_strptime(boardapprovaldate, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
              WHEN regexp_full_match(boardapprovaldate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN CAST(try_strptime(boardapprovaldate, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS approval_date,
         CASE WHEN regexp_full_match(closingdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN CAST(try_strptime(closingdate, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
              WHEN regexp_full_match(closingdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                THEN CAST(try_strptime(closingdate, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS closing_date,
         CASE WHEN regexp_full_match(replace(totalamt, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(totalamt, ',', '') AS DOUBLE) END AS commitment_usd
  FROM latest
),
features AS (
  SELECT project_id, coalesce(region, 'Unknown') AS region, coalesce(primary_sector, 'Unknown') AS primary_sector,
         coalesce(lending_instrument, 'Unknown') AS lending_instrument, commitment_usd,
         CAST(coalesce(year(approval_date), 0) AS INTEGER) AS approval_year,
         CAST(coalesce(date_diff('day', approval_date, closing_date), -1) AS INTEGER) AS planned_duration_days,
         CAST(approval_date IS NOT NULL AS INTEGER) AS has_approval_date,
         CAST(closing_date IS NOT NULL AS INTEGER) AS has_closing_date,
         CAST(status = 'Closed' AS INTEGER) AS label
  FROM silver WHERE status IN ('Closed', 'Dropped') AND commitment_usd IS NOT NULL
)
