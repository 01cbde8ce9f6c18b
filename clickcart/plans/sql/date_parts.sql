SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(quarter(created_at) AS INTEGER) AS quarter,
  CAST(month(created_at) AS INTEGER) AS month, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
GROUP BY ALL
