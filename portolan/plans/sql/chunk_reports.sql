-- uses: replay, listing, extract
-- Overlapping 1,500-character windows every 1,300 characters of the normalized text.
SELECT chunk_id, doc_id, project_id, chunk_index, text FROM chunks
