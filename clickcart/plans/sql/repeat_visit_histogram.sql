-- Users with a first visit in [2014-01-01, 2014-11-01], counted by their repeat visits there.
WITH s AS (
    SELECT DISTINCT website_session_id, user_id, is_repeat_session FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-01' AND user_id IS NOT NULL
),
u AS (
    SELECT user_id, COUNT(CASE WHEN is_repeat_session = 1 THEN 1 END) AS repeat_sessions
    FROM s GROUP BY user_id HAVING MIN(is_repeat_session) = 0
)
SELECT repeat_sessions, COUNT(*) AS users FROM u GROUP BY 1 ORDER BY 1
