-- uses: replay, silver
-- Sorted distinct sectors of the feature table.
SELECT primary_sector, CAST(row_number() OVER (ORDER BY primary_sector) AS INTEGER) AS position
FROM (SELECT DISTINCT primary_sector FROM features)
