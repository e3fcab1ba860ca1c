-- The 20 latest distinct access events strictly after the cut-off, with e-mail.
WITH e AS (
  SELECT DISTINCT event_id, event_time, user_identity.email AS email, service_name, action_name
  FROM access_audit WHERE event_time > TIMESTAMP '2026-06-01 00:00:00'
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY event_time DESC, event_id) AS INTEGER) AS rank,
         event_id, event_time, email, service_name, action_name
  FROM e
) WHERE rank <= 20
