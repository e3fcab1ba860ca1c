-- uses: replay, silver
-- Row and non-null counts of silver plus raw date texts of bronze.
SELECT (SELECT count(*) FROM silver) AS n_rows, (SELECT count(project_id) FROM silver) AS n_project_id,
       (SELECT count(project_name) FROM silver) AS n_project_name, (SELECT count(country) FROM silver) AS n_country,
       (SELECT count(region) FROM silver) AS n_region, (SELECT count(primary_sector) FROM silver) AS n_primary_sector,
       (SELECT count(lending_instrument) FROM silver) AS n_lending_instrument, (SELECT count(status) FROM silver) AS n_status,
       (SELECT count(approval_date) FROM silver) AS n_approval_date, (SELECT count(closing_date) FROM silver) AS n_closing_date,
       (SELECT count(commitment_usd) FROM silver) AS n_commitment_usd,
       (SELECT count(boardapprovaldate) FROM bronze) AS n_raw_boardapprovaldate,
       (SELECT count(closingdate) FROM bronze) AS n_raw_closingdate
