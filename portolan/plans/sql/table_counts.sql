-- uses: replay, silver, listing, extract
-- Row counts of the tables the weekly refresh writes.
SELECT 'bronze.projects_raw' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM bronze
UNION ALL SELECT 'silver.projects', count(*) FROM silver
UNION ALL SELECT 'gold.commitments_by_sector', count(*) FROM (SELECT DISTINCT region, primary_sector FROM silver)
UNION ALL SELECT 'ml.project_features', count(*) FROM features
UNION ALL SELECT 'docs.icr_metadata', count(*) FROM metadata
UNION ALL SELECT 'docs.icr_chunks', count(*) FROM chunks
UNION ALL SELECT 'docs.icr_embeddings', count(*) FROM chunks
