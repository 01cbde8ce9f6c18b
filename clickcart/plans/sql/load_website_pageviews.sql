-- Clean pageviews: valid rows once each, leaving out ids whose rows disagree.
WITH v AS (
    SELECT DISTINCT * FROM website_pageviews
    WHERE website_pageview_id IS NOT NULL AND created_at IS NOT NULL AND website_session_id IS NOT NULL
)
SELECT * FROM v
WHERE website_pageview_id IN (SELECT website_pageview_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)
