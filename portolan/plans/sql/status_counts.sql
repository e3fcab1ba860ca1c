-- uses: replay, silver
-- Projects per status, null as a group.
SELECT status, count(*) AS n FROM silver GROUP BY status
