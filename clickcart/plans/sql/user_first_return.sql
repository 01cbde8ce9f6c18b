-- Each first visit with the earliest later repeat visit of the same user.
WITH s AS (
    SELECT DISTINCT website_session_id, user_id, created_at, is_repeat_session FROM website_sessions WHERE user_id IS NOT NULL
),
r AS (
    SELECT f.website_session_id, f.user_id, f.created_at AS first_session_at, MIN(n.created_at) AS second_session_at
    FROM s AS f
    JOIN s AS n ON n.user_id = f.user_id AND n.website_session_id > f.website_session_id AND n.is_repeat_session = 1
    WHERE f.is_repeat_session = 0
    GROUP BY 1, 2, 3
)
SELECT website_session_id, user_id, first_session_at, second_session_at,
       CAST(date_diff('day', CAST(first_session_at AS DATE), CAST(second_session_at AS DATE)) AS INTEGER) AS days_to_return
FROM r
