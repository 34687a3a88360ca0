SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_checkins,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM user_checkins WHERE ts IS NOT NULL GROUP BY 1
