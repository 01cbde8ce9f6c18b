-- Clean sessions: valid rows once each, leaving out ids whose rows disagree.
WITH v AS (
    SELECT DISTINCT * FROM website_sessions
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL AND device_type IS NOT NULL
      AND is_repeat_session IN (0, 1)
)
SELECT * FROM v
WHERE website_session_id IN (SELECT website_session_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)
