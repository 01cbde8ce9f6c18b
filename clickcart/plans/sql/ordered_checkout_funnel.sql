-- Sessions that reach each checkout step in order within 30 minutes of a landing page: from every
-- landing, always the earliest next step.
WITH hits AS (
    SELECT DISTINCT website_session_id AS sid, created_at AS seen, pageview_url AS url,
           CASE WHEN pageview_url = '/products' THEN 2
                WHEN pageview_url IN ('/the-classic-woolly-yak', '/the-moonlit-cuddle-bear', '/the-sleepy-koala-duo', '/the-pocket-panda-mini') THEN 3
                WHEN pageview_url = '/cart' THEN 4
                WHEN pageview_url = '/shipping' THEN 5
                WHEN pageview_url IN ('/billing', '/billing-2') THEN 6
                WHEN pageview_url = '/thank-you-for-your-order' THEN 7 END AS step
    FROM website_pageviews
),
s1 AS (SELECT sid, url AS page, seen AS begun, seen FROM hits WHERE url IN ('/home', '/lander-1', '/lander-2', '/lander-3')),
s2 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s1 p JOIN hits h ON h.sid = p.sid AND h.step = 2 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
s3 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s2 p JOIN hits h ON h.sid = p.sid AND h.step = 3 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
s4 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s3 p JOIN hits h ON h.sid = p.sid AND h.step = 4 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
s5 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s4 p JOIN hits h ON h.sid = p.sid AND h.step = 5 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
s6 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s5 p JOIN hits h ON h.sid = p.sid AND h.step = 6 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
s7 AS (SELECT p.sid, page, begun, MIN(h.seen) AS seen FROM s6 p JOIN hits h ON h.sid = p.sid AND h.step = 7 AND h.seen >= p.seen AND h.seen <= begun + INTERVAL 30 MINUTE GROUP BY ALL),
reached AS (
    SELECT sid, page, 1 AS step FROM s1 UNION ALL SELECT sid, page, 2 FROM s2 UNION ALL SELECT sid, page, 3 FROM s3
    UNION ALL SELECT sid, page, 4 FROM s4 UNION ALL SELECT sid, page, 5 FROM s5 UNION ALL SELECT sid, page, 6 FROM s6
    UNION ALL SELECT sid, page, 7 FROM s7
),
counts AS (
    SELECT landing_page, n.step, COUNT(DISTINCT r.sid) AS sessions
    FROM (VALUES ('/home'), ('/lander-1'), ('/lander-2'), ('/lander-3')) AS l(landing_page)
    CROSS JOIN (SELECT UNNEST([1, 2, 3, 4, 5, 6, 7])::INT AS step) n
    LEFT JOIN reached r ON r.page = landing_page AND r.step = n.step
    GROUP BY ALL
)
SELECT landing_page, step, sessions,
       sessions::DOUBLE / NULLIF(LAG(sessions) OVER (PARTITION BY landing_page ORDER BY step), 0) AS step_rate
FROM counts
