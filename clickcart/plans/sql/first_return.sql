SELECT f.website_session_id, f.user_id, f.created_at AS first_session_at, MIN(r.created_at) AS second_session_at
FROM website_sessions f
JOIN website_sessions r
  ON r.user_id = f.user_id AND r.website_session_id > f.website_session_id AND r.is_repeat_session = 1
WHERE f.is_repeat_session = 0 AND f.created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-02'
GROUP BY 1, 2, 3
