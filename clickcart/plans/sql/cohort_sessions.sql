-- All sessions in [2014-01-01, 2014-11-05] of users with a first visit there.
WITH s AS (
    SELECT DISTINCT * FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-05'
)
SELECT * FROM s
WHERE user_id IN (SELECT user_id FROM s WHERE is_repeat_session = 0 AND user_id IS NOT NULL)
