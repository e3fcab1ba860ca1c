-- uses: replay, listing, extract
-- Text of each downloaded report, or an error row if it is not UTF-8.
SELECT doc_id, project_id, path, text, n_pages, error FROM extracted
