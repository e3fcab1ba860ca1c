fetches AS (
  SELECT DISTINCT fetch_id, endpoint, page_offset, fetched_at, http_status, body FROM api_pages
),
attempts AS (
  SELECT endpoint, page_offset, count(*) AS attempts,
         count(*) FILTER (WHERE NOT coalesce(http_status = 200 AND body IS NOT NULL, false)) AS failures,
         bool_or(coalesce(http_status = 200 AND body IS NOT NULL, false)) AS succeeded,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM fetches GROUP BY endpoint, page_offset
),
chosen AS (
  SELECT endpoint, page_offset, fetch_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, page_offset ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetches WHERE http_status = 200 AND body IS NOT NULL
  ) WHERE rn = 1
),
pagestat AS (
  SELECT a.*, TRY_CAST(trim(json_extract_string(c.body, '$.total')) AS DOUBLE) AS total,
         coalesce(len(json_keys(c.body, CASE WHEN a.endpoint = 'projects' THEN '$.projects' ELSE '$.documents' END)), 0)
           AS n_records
  FROM attempts a LEFT JOIN chosen c USING (endpoint, page_offset)
),
scan AS (
  SELECT *,
         (NOT succeeded AND coalesce(NOT lag(succeeded, 1) OVER w, false) AND coalesce(NOT lag(succeeded, 2) OVER w, false))
         OR (succeeded AND n_records = 0)
         OR (succeeded AND total IS NOT NULL AND page_offset >= total) AS stop
  FROM pagestat WINDOW w AS (PARTITION BY endpoint ORDER BY page_offset)
),
scan_kept AS (
  SELECT s.*, s.succeeded AND (m.stop_at IS NULL OR s.page_offset < m.stop_at) AS kept
  FROM scan s LEFT JOIN (
    SELECT endpoint, min(page_offset) FILTER (WHERE stop) AS stop_at FROM scan GROUP BY endpoint
  ) m USING (endpoint)
),
records AS (
  SELECT c.page_offset, c.fetched_at,
         unnest(map_entries(json_transform(json_extract(c.body, '$.projects'), '"MAP(VARCHAR, JSON)"'))) AS kv
  FROM chosen c JOIN scan_kept k USING (endpoint, page_offset)
  WHERE c.endpoint = 'projects' AND k.kept
),
bronze AS (
  SELECT page_offset, fetched_at, kv.key AS project_id,
         kv.value->>'project_name' AS project_name, kv.value->>'countryshortname' AS countryshortname,
         kv.value->>'regionname' AS regionname, kv.value->>'status' AS status,
         kv.value->>'boardapprovaldate' AS boardapprovaldate, kv.value->>'closingdate' AS closingdate,
         kv.value->>'totalamt' AS totalamt, kv.value->>'lendinginstr' AS lendinginstr,
         json_extract_string(kv.value, '$.sector1.Name') AS sector_name,
         kv.value->>'borrower' AS borrower, kv.value->>'project_abstract' AS project_abstract
  FROM records
)
