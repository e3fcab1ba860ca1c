-- uses: topk
-- Brute-force cosine top-k: every question scored against every stored chunk.
SELECT * FROM topk
