-- Kaplan-Meier estimate of the share of first-time visitors who have returned by each day.
WITH s AS (SELECT DISTINCT website_session_id AS id, user_id, created_at, is_repeat_session AS again, utm_source FROM website_sessions),
cases AS (
    SELECT f.id, f.utm_source, f.created_at::DATE AS first_day, MIN(r.created_at)::DATE AS back
    FROM s f LEFT JOIN s r ON r.user_id = f.user_id AND r.again = 1 AND r.id > f.id
    WHERE f.again = 0 AND f.user_id IS NOT NULL
    GROUP BY ALL
),
lengths AS (
    SELECT utm_source, back IS NOT NULL AS returned,
           GREATEST(0, COALESCE(back, (SELECT MAX(created_at)::DATE FROM s)) - first_day)::INT AS day
    FROM cases
),
days AS (SELECT utm_source, day, COUNT(*) AS ended, COUNT_IF(returned) AS returns FROM lengths GROUP BY ALL),
risk AS (SELECT *, SUM(ended) OVER (PARTITION BY utm_source ORDER BY day DESC)::BIGINT AS at_risk FROM days)
SELECT utm_source, day, at_risk, returns::BIGINT AS returns,
       1 - PRODUCT(1 - returns::DOUBLE / at_risk) OVER (PARTITION BY utm_source ORDER BY day) AS returned_share
FROM risk WHERE returns > 0
