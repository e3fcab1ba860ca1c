-- Requests, token sums and first/last request per served entity, busiest first.
SELECT served_entity_id, count(*) AS total_requests,
       CAST(sum(input_token_count) AS BIGINT) AS total_input_tokens,
       CAST(sum(output_token_count) AS BIGINT) AS total_output_tokens,
       min(request_time) AS first_request, max(request_time) AS last_request,
       CAST(row_number() OVER (ORDER BY count(*) DESC, served_entity_id) AS INTEGER) AS busiest_rank
FROM endpoint_usage GROUP BY served_entity_id
