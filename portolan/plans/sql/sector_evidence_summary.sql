-- uses: replay, silver, listing, extract
-- Per feature sector: projects, completion rate, their reports and chunks.
WITH per_doc AS (SELECT doc_id, count(*) AS n FROM chunks GROUP BY doc_id),
per_project AS (
  SELECT m.project_id, count(*) AS reports, coalesce(sum(p.n), 0) AS chunks
  FROM metadata m LEFT JOIN per_doc p USING (doc_id) GROUP BY m.project_id
),
s AS (
  SELECT f.primary_sector, count(*) AS n_projects, sum(f.label) AS closed,
         coalesce(sum(p.reports), 0) AS n_reports, coalesce(sum(p.chunks), 0) AS n_chunks
  FROM features f LEFT JOIN per_project p USING (project_id) GROUP BY f.primary_sector
)
SELECT primary_sector, CAST(n_projects AS BIGINT) AS n_projects,
       floor((2000 * closed + n_projects) / (2 * n_projects)) / 10.0 AS completion_rate_pct,
       CAST(n_reports AS BIGINT) AS n_reports, CAST(n_chunks AS BIGINT) AS n_chunks
FROM s
