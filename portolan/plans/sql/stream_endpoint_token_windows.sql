-- Hourly requests and token sums per served entity over the whole usage log.
SELECT served_entity_id, date_trunc('hour', request_time) AS window_start, count(*) AS requests,
       CAST(sum(input_token_count) AS BIGINT) AS input_tokens,
       CAST(sum(output_token_count) AS BIGINT) AS output_tokens
FROM endpoint_usage GROUP BY 1, 2
