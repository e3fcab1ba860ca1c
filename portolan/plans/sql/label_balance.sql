-- uses: replay, silver
-- Rows and half-up share per label.
WITH c AS (SELECT label, count(*) AS n FROM features GROUP BY label), t AS (SELECT sum(n) AS total FROM c)
SELECT label, n, floor((2000 * n + total) / (2 * total)) / 10.0 AS pct FROM c, t
