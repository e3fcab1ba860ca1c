-- uses: replay, silver, listing
-- Per sector: projects, projects with a downloaded report, their reports, coverage.
WITH per_project AS (SELECT project_id, count(*) AS reports FROM metadata GROUP BY project_id),
j AS (SELECT s.primary_sector, p.reports FROM silver s LEFT JOIN per_project p USING (project_id) WHERE s.primary_sector IS NOT NULL)
SELECT primary_sector, count(*) AS n_projects, count(reports) AS n_with_report, CAST(coalesce(sum(reports), 0) AS BIGINT) AS n_reports,
       floor((2000 * count(reports) + count(*)) / (2 * count(*))) / 10.0 AS coverage_pct
FROM j GROUP BY primary_sector
