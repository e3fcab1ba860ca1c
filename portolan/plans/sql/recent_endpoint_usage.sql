-- The 10 latest usage rows of the project-success endpoint.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY window_start_time DESC, request_time DESC, request_id) AS INTEGER) AS rank,
         request_id, endpoint_name, served_entity_id, requester, request_time, window_start_time,
         status_code, input_token_count, output_token_count
  FROM endpoint_usage WHERE endpoint_name = 'project-success'
) WHERE rank <= 10
