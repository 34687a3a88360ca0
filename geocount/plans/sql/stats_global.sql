SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM user_checkins
