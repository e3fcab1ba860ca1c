-- uses: replay, silver
-- Completion rate per known region with more than 50 projects.
SELECT region, count(*) AS n_projects, floor((2000 * sum(label) + count(*)) / (2 * count(*))) / 10.0 AS completion_rate_pct
FROM features WHERE region <> 'Unknown' GROUP BY region HAVING count(*) > 50
