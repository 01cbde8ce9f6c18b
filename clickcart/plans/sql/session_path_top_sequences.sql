WITH pv AS (
  SELECT DISTINCT website_session_id AS sid, website_pageview_id AS id, pageview_url AS url FROM website_pageviews
), runs AS (
  SELECT sid, url AS page_1, LEAD(url) OVER w AS page_2, LEAD(url, 2) OVER w AS page_3,
    FIRST_VALUE(url) OVER w AS landing_page, ROW_NUMBER() OVER w AS position,
    LEAST(COUNT(*) OVER (PARTITION BY sid) - ROW_NUMBER() OVER w + 1, 3) AS pages
  FROM pv WINDOW w AS (PARTITION BY sid ORDER BY id)
), sequences AS (
  SELECT landing_page, CAST(pages AS INTEGER) AS pages, page_1, page_2, page_3, COUNT(*) AS occurrences,
    COUNT(DISTINCT sid) AS sessions, COUNT(*) FILTER (position = 1) AS opening_sessions
  FROM runs WHERE pages = 3 OR position = 1
  GROUP BY ALL
)
SELECT *, RANK() OVER (PARTITION BY landing_page ORDER BY opening_sessions DESC) AS path_rank
FROM sequences
