SELECT pages_seen, COUNT(*) AS sessions
FROM (
  SELECT COUNT(DISTINCT pageview_url) AS pages_seen FROM website_pageviews GROUP BY website_session_id
)
GROUP BY pages_seen
