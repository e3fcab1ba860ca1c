-- uses: replay, silver
-- Silver projects.
SELECT project_id, project_name, country, region, primary_sector, lending_instrument, status, approval_date,
       closing_date, commitment_usd FROM silver
