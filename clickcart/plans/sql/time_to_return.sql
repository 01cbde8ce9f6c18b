-- Days from a first visit in [2014-01-01, 2014-11-02] to the user's earliest later repeat visit.
WITH s AS (
    SELECT DISTINCT website_session_id, user_id, created_at, is_repeat_session FROM website_sessions
    WHERE user_id IS NOT NULL
),
r AS (
    SELECT f.website_session_id, f.created_at AS first_at, MIN(n.created_at) AS second_at
    FROM s AS f
    JOIN s AS n ON n.user_id = f.user_id AND n.website_session_id > f.website_session_id AND n.is_repeat_session = 1
    WHERE f.is_repeat_session = 0 AND f.created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-02'
    GROUP BY 1, 2
),
d AS (SELECT date_diff('day', CAST(first_at AS DATE), CAST(second_at AS DATE)) AS days FROM r)
SELECT CAST((2 * SUM(days) * 10000 + COUNT(days)) // (2 * NULLIF(COUNT(days), 0)) AS DOUBLE) / 10000 AS avg_days_first_to_second_session,
       CAST(MIN(days) AS INTEGER) AS min_days_first_to_second_session,
       CAST(MAX(days) AS INTEGER) AS max_days_first_to_second_session
FROM d
