SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(DISTINCT website_session_id) AS sessions, COUNT(DISTINCT user_id) AS users
FROM website_sessions
GROUP BY ALL
