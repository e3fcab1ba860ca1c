-- uses: replay, listing
-- Manifest entries whose file was downloaded.
SELECT doc_id, project_id, path, doc_date FROM metadata
