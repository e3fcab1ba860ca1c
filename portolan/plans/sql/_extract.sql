files AS (
  SELECT m.doc_id, m.project_id, f.path, f.content FROM metadata m JOIN report_files f ON f.path = m.path
),
extracted AS (
  SELECT doc_id, project_id, path,
         CASE WHEN TRY(decode(content)) IS NULL THEN NULL ELSE replace(decode(content), chr(12), chr(10)) END AS text,
         CASE WHEN TRY(decode(content)) IS NULL THEN NULL WHEN octet_length(content) = 0 THEN 0
              ELSE CAST(length(decode(content)) - length(replace(decode(content), chr(12), '')) + 1 AS INTEGER) END AS n_pages,
         CASE WHEN TRY(decode(content)) IS NULL THEN 'unreadable' END AS error
  FROM files
),
normalized AS (
  SELECT doc_id, project_id,
         trim(regexp_replace(text, '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', ' ', 'g'), ' ') AS norm
  FROM extracted WHERE text IS NOT NULL
),
chunks AS (
  SELECT doc_id || '_' || CAST(j AS VARCHAR) AS chunk_id, doc_id, project_id, CAST(j AS INTEGER) AS chunk_index,
         substring(norm, 1300 * j + 1, 1500) AS text
  FROM normalized, range(0, CAST(ceil(length(norm) / 1300.0) AS BIGINT)) AS r(j)
)
