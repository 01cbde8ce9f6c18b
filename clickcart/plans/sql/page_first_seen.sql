-- The lowest pageview id of /lander-1.
SELECT MIN(website_pageview_id) AS first_pageview_id
FROM website_pageviews
WHERE pageview_url = '/lander-1'
