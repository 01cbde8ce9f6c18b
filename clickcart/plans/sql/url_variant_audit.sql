-- Raw urls that differ from a known page only by case, a trailing slash or a query string.
WITH k AS (
    SELECT * FROM (VALUES ('/home'), ('/lander-1'), ('/lander-2'), ('/lander-3'), ('/products'),
        ('/the-classic-woolly-yak'), ('/the-moonlit-cuddle-bear'), ('/the-sleepy-koala-duo'), ('/the-pocket-panda-mini'),
        ('/cart'), ('/shipping'), ('/billing'), ('/billing-2'), ('/thank-you-for-your-order')) AS t(url)
),
p AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url,
           translate(split_part(pageview_url, '?', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS base
    FROM website_pageviews WHERE pageview_url IS NOT NULL
),
n AS (
    SELECT *, CASE WHEN length(base) > 1 AND suffix(base, '/') THEN base[1:length(base) - 1] ELSE base END AS canonical_url
    FROM p
)
SELECT pageview_url AS raw_url, canonical_url, COUNT(*) AS pageviews, COUNT(DISTINCT website_session_id) AS sessions
FROM n
WHERE pageview_url NOT IN (SELECT url FROM k) AND canonical_url IN (SELECT url FROM k)
GROUP BY 1, 2
