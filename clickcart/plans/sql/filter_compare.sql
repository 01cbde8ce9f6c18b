SELECT DISTINCT *
FROM website_sessions
WHERE (utm_campaign = 'nonbrand' AND created_at > TIMESTAMP '2012-04-12' AND created_at < TIMESTAMP '2012-11-27')
  OR utm_source <> 'gsearch'
