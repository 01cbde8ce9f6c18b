-- Landing-page tests of all time: runs of weeks in which two pages each took a fifth or more of the
-- landings of a source and campaign. The normal tail is added up by Simpson's rule.
WITH pv AS (
    SELECT website_session_id, MIN(website_pageview_id) AS id, ARG_MIN(COALESCE(pageview_url, '?none'), website_pageview_id) AS url
    FROM website_pageviews GROUP BY 1
),
landings AS (
    SELECT DISTINCT s.website_session_id, utm_source, utm_campaign, date_trunc('week', s.created_at)::DATE AS week, id,
           split_part(url, '?', 1) AS page, EXISTS (FROM shop_orders AS o WHERE o.website_session_id = s.website_session_id) AS won
    FROM website_sessions AS s JOIN pv USING (website_session_id) WHERE url <> '?none'
),
pages AS (SELECT page, MIN(id) AS born FROM landings GROUP BY 1),
weekly AS (
    SELECT utm_source, utm_campaign, week, page, COUNT(*) AS n, COUNT(*) FILTER (won) AS c,
           SUM(COUNT(*)) OVER (PARTITION BY utm_source, utm_campaign, week) AS total
    FROM landings GROUP BY utm_source, utm_campaign, week, page
),
tested AS (SELECT * FROM weekly JOIN pages USING (page) WHERE n >= 0.2 * total),
pairs AS (
    SELECT a.utm_source, a.utm_campaign, a.week, a.page AS control_page, b.page AS variant_page,
           a.n AS n1, b.n AS n2, a.c AS c1, b.c AS c2
    FROM tested AS a JOIN tested AS b
      ON a.utm_source IS NOT DISTINCT FROM b.utm_source AND a.utm_campaign IS NOT DISTINCT FROM b.utm_campaign
     AND a.week = b.week AND a.born < b.born
),
marked AS (
    SELECT *, week - 7 * ROW_NUMBER() OVER (PARTITION BY utm_source, utm_campaign, control_page, variant_page ORDER BY week)::INT AS run
    FROM pairs
),
runs AS (
    SELECT utm_source, utm_campaign, control_page, variant_page, MIN(week) AS first_week, MAX(week) AS last_week,
           SUM(n1)::BIGINT AS n1, SUM(n2)::BIGINT AS n2, SUM(c1)::BIGINT AS c1, SUM(c2)::BIGINT AS c2
    FROM marked GROUP BY utm_source, utm_campaign, control_page, variant_page, run HAVING COUNT(*) >= 2
),
scores AS (
    SELECT *, (c1 + c2) / (n1 + n2) AS p,
           CASE WHEN p > 0 AND p < 1 THEN ABS(c2 / n2 - c1 / n1) / SQRT(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z
    FROM runs
)
SELECT utm_source, utm_campaign, control_page, variant_page, first_week, last_week, n1 AS control_sessions,
       n2 AS variant_sessions, c1 AS control_orders, c2 AS variant_orders,
       1 - list_sum(list_transform(range(0, 2001), lambda i:
           CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * EXP(-POWER(z * i / 2000, 2) / 2)
       )) * z / 6000 * SQRT(2 / PI()) AS p_value
FROM scores
