SELECT user_id, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING COUNT(DISTINCT website_session_id) >= 2
