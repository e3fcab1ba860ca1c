-- uses: replay, silver
-- Silver merged batch by batch ends equal to silver built in one pass.
SELECT project_id, project_name, country, region, primary_sector, lending_instrument, status, approval_date,
       closing_date, commitment_usd FROM silver
