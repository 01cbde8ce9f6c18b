SELECT DISTINCT website_session_id, created_at,
  CASE WHEN created_at < TIMESTAMP '2013-12-12' THEN 'A. Pre_Cross_Sell' ELSE 'B. Post_Cross_Sell' END AS time_period
FROM website_sessions
