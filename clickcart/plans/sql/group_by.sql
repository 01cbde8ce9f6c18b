SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, device_type, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
GROUP BY ALL
