-- Each access event once, e-mail flattened.
SELECT DISTINCT event_id, event_time, event_date, user_identity.email AS email, service_name, action_name, status_code
FROM access_audit
