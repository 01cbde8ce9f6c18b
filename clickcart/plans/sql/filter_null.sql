SELECT DISTINCT * FROM website_sessions WHERE utm_source IS NULL AND http_referer IS NOT NULL
