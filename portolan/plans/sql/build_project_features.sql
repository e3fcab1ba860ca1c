-- uses: replay, silver
-- Outcome-model feature rows.
SELECT * FROM features
