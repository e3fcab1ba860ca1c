-- Audit events and statements per user side by side.
WITH a AS (
  SELECT user_identity.email AS user_email, count(DISTINCT event_id) AS audit_events,
         min(event_time) AS a_first, max(event_time) AS a_last
  FROM access_audit WHERE user_identity.email IS NOT NULL GROUP BY 1
), q AS (
  SELECT executed_by AS user_email, count(*) AS queries,
         count(*) FILTER (WHERE execution_status = 'FAILED') AS failed_queries,
         min(start_time) AS q_first, max(start_time) AS q_last
  FROM query_history GROUP BY 1
)
SELECT coalesce(a.user_email, q.user_email) AS user_email,
       coalesce(audit_events, 0) AS audit_events, coalesce(queries, 0) AS queries,
       coalesce(failed_queries, 0) AS failed_queries,
       least(a_first, q_first) AS first_seen, greatest(a_last, q_last) AS last_seen
FROM a FULL OUTER JOIN q ON a.user_email = q.user_email
