-- Monthly acquisition cohorts (month of a user's lowest session id) and their active users by month offset.
WITH s AS (SELECT DISTINCT website_session_id, user_id, created_at FROM website_sessions WHERE user_id IS NOT NULL),
c AS (
    SELECT user_id, CAST(date_trunc('month', arg_min(created_at, website_session_id)) AS DATE) AS cohort_month
    FROM s GROUP BY 1
),
a AS (
    SELECT c.cohort_month, s.user_id,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', s.created_at) AS DATE)) AS INTEGER) AS months_since
    FROM s JOIN c ON c.user_id = s.user_id
),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM c GROUP BY 1)
SELECT a.cohort_month, a.months_since, sizes.cohort_users, COUNT(DISTINCT a.user_id) AS active_users,
       CAST(COUNT(DISTINCT a.user_id) AS DOUBLE) / sizes.cohort_users AS retention
FROM a JOIN sizes ON sizes.cohort_month = a.cohort_month
GROUP BY 1, 2, 3
