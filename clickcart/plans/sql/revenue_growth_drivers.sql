-- Each quarter's change in revenue since the quarter before, split into the effects of traffic,
-- traffic mix, conversion and order value, over segments of source, campaign and device.
WITH s AS (
    SELECT DISTINCT website_session_id, year(created_at) * 4 + quarter(created_at) - 1 AS q,
           [utm_source, utm_campaign, device_type] AS seg
    FROM website_sessions WHERE created_at < TIMESTAMP '2015-01-01'
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
seg AS (
    SELECT q, seg::VARCHAR AS seg, COUNT(DISTINCT s.website_session_id)::DOUBLE AS s, COUNT(order_id)::DOUBLE AS o,
           COALESCE(SUM(price_usd), 0)::DOUBLE AS r
    FROM s LEFT JOIN o USING (website_session_id) GROUP BY ALL
),
total AS (SELECT q, SUM(s) AS s, SUM(o) AS o, SUM(r) AS r FROM seg GROUP BY q),
cells AS (
    SELECT n.q, n.seg FROM seg AS n UNION SELECT b.q + 1, b.seg FROM seg AS b
),
parts AS (
    SELECT c.q, COALESCE(n.s, 0) AS s1, COALESCE(b.s, 0) AS s0, t1.s AS st1, t0.s AS st0,
           COALESCE(b.o / NULLIF(b.s, 0), t0.o / t0.s) AS k0, COALESCE(b.r / NULLIF(b.o, 0), t0.r / NULLIF(t0.o, 0)) AS a0,
           COALESCE(n.o / n.s, 0) AS k1, COALESCE(n.r / NULLIF(n.o, 0), 0) AS a1
    FROM cells AS c JOIN total AS t1 ON t1.q = c.q JOIN total AS t0 ON t0.q = c.q - 1
    LEFT JOIN seg AS n ON n.q = c.q AND n.seg = c.seg
    LEFT JOIN seg AS b ON b.q = c.q - 1 AND b.seg = c.seg
),
effects AS (
    SELECT q, SUM((s1 - s0 * st1 / st0) * k0 * a0) AS mix, SUM(s1 * (k1 - k0) * a0) AS conversion,
           SUM(CASE WHEN k1 > 0 THEN s1 * k1 * (a1 - a0) ELSE 0 END) AS order_value
    FROM parts GROUP BY q
)
SELECT (t.q // 4)::INTEGER AS year, (t.q % 4 + 1)::INTEGER AS quarter, t.r::DECIMAL(22, 2) AS revenue,
       CASE WHEN b.o > 0 THEN ROUND(t.r - b.r, 2) END AS revenue_change,
       CASE WHEN b.o > 0 THEN ROUND(b.r * (t.s / b.s - 1), 2) END AS traffic_effect,
       CASE WHEN b.o > 0 THEN ROUND(mix, 2) END AS mix_effect,
       CASE WHEN b.o > 0 THEN ROUND(conversion, 2) END AS conversion_effect,
       CASE WHEN b.o > 0 THEN ROUND(order_value, 2) END AS order_value_effect
FROM total AS t LEFT JOIN total AS b ON b.q = t.q - 1 LEFT JOIN effects AS e ON e.q = t.q
