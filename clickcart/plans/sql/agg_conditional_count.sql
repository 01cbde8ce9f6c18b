SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
  COUNT(DISTINCT CASE WHEN device_type = 'desktop' THEN website_session_id END) AS desktop_sessions,
  COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mobile_sessions,
  COUNT(DISTINCT CASE WHEN device_type = 'tablet' THEN website_session_id END) AS tablet_sessions
FROM website_sessions
GROUP BY ALL
