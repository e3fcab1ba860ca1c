-- uses: replay, silver
-- Each stored chunk with its project's sector, region and status.
SELECT c.chunk_id, c.project_id, s.primary_sector, s.region, s.status
FROM chunk_embeddings c LEFT JOIN silver s ON s.project_id = c.project_id
