-- uses: replay, listing
-- Download manifest from the report listing.
SELECT doc_id, project_id, pdf_url, doc_date, path FROM manifest
