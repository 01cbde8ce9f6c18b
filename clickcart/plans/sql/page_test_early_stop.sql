-- Running totals of both page tests per day, with an always valid p-value of their orders.
WITH v AS (SELECT DISTINCT website_pageview_id AS id, website_session_id AS sid, created_at, pageview_url AS url FROM website_pageviews),
paid AS (SELECT DISTINCT website_session_id AS sid FROM website_sessions WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
views AS (
    SELECT 'landing' AS test, id, sid, created_at, url = '/lander-1' AS variant FROM v SEMI JOIN paid USING (sid)
    WHERE url IN ('/home', '/lander-1') AND id >= (SELECT MIN(id) FROM v WHERE url = '/lander-1') AND created_at < TIMESTAMP '2012-07-28'
    UNION ALL
    SELECT 'billing', id, sid, created_at, url = '/billing-2' FROM v
    WHERE url IN ('/billing', '/billing-2') AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'
),
seen AS (SELECT test, sid, ARG_MIN(variant, id) AS variant, ARG_MIN(created_at, id)::DATE AS day FROM views GROUP BY ALL),
bought AS (SELECT website_session_id AS sid, MIN(created_at)::DATE AS ordered FROM shop_orders GROUP BY 1),
days AS (SELECT test, UNNEST(GENERATE_SERIES(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM seen GROUP BY test),
totals AS (
    SELECT d.test, d.day,
           COUNT(*) FILTER (WHERE NOT variant) AS control_sessions, COUNT(*) FILTER (WHERE variant) AS variant_sessions,
           COUNT(*) FILTER (WHERE NOT variant AND ordered <= d.day) AS control_orders, COUNT(*) FILTER (WHERE variant AND ordered <= d.day) AS variant_orders
    FROM days d JOIN seen s ON s.test = d.test AND s.day <= d.day LEFT JOIN bought USING (sid)
    GROUP BY ALL
),
evidence AS (
    SELECT *, (control_orders + variant_orders) * LN(2) + LGAMMA(control_orders + 1) + LGAMMA(variant_orders + 1)
              - LGAMMA(control_orders + variant_orders + 2) AS e
    FROM totals
),
judged AS (SELECT *, LEAST(1, EXP(-MAX(e) OVER (PARTITION BY test ORDER BY day))) AS p_value FROM evidence)
SELECT test, day, control_sessions::BIGINT AS control_sessions, variant_sessions::BIGINT AS variant_sessions,
       control_orders::BIGINT AS control_orders, variant_orders::BIGINT AS variant_orders, p_value, p_value <= 0.05 AS stop
FROM judged
