-- Daily requests, failures and token sums per endpoint and served entity.
SELECT endpoint_name, served_entity_id, CAST(request_time AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status_code <> 200) AS failed,
       CAST(sum(input_token_count) AS BIGINT) AS input_tokens,
       CAST(sum(output_token_count) AS BIGINT) AS output_tokens
FROM endpoint_usage GROUP BY 1, 2, 3
