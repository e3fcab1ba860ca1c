-- uses: replay
-- Bronze rows of every kept page, stamped with the last logged project fetch.
SELECT *, (SELECT max(fetched_at) FROM api_pages WHERE endpoint = 'projects') AS _ingested_at FROM bronze
