-- uses: replay, listing
-- Manifest entries without a downloaded file.
SELECT doc_id, project_id, pdf_url, path FROM manifest WHERE path NOT IN (SELECT path FROM report_files)
