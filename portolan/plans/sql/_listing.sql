entries AS (
  SELECT c.fetched_at, c.fetch_id,
         unnest(map_entries(json_transform(json_extract(c.body, '$.documents'), '"MAP(VARCHAR, JSON)"'))) AS kv
  FROM chosen c WHERE c.endpoint = 'documents'
),
listing AS (
  SELECT doc_id, projectid, pdfurl, docdt FROM (
    SELECT kv.key AS doc_id, kv.value->>'projectid' AS projectid, kv.value->>'pdfurl' AS pdfurl,
           kv.value->>'docdt' AS docdt,
           row_number() OVER (PARTITION BY kv.key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM entries
  ) WHERE rn = 1
),
manifest AS (
  SELECT doc_id, projectid AS project_id, pdfurl AS pdf_url, docdt AS doc_date,
         '/landing/reports/' || projectid || '_' || doc_id || '.pdf' AS path
  FROM listing
  WHERE pdfurl IS NOT NULL AND pdfurl <> '' AND projectid IS NOT NULL AND projectid <> 'unknown'
),
metadata AS (
  SELECT doc_id, project_id, path, doc_date FROM manifest WHERE path IN (SELECT path FROM report_files)
)
