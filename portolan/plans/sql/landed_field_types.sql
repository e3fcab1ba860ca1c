-- uses: replay
-- Top-level fields of the kept project records by JSON type.
WITH fields AS (SELECT unnest(map_entries(json_transform(kv.value, '"MAP(VARCHAR, JSON)"'))) AS f FROM records)
SELECT f.key AS field,
       CASE json_type(f.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS n_records
FROM fields GROUP BY ALL
