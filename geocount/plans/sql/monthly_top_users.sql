SELECT month, rank, user_id, n_checkins FROM (
  SELECT month, user_id, n_checkins,
         CAST(row_number() OVER (PARTITION BY month ORDER BY n_checkins DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT strftime(timezone('UTC', ts), '%Y%m') AS month, user_id, CAST(count(*) AS BIGINT) AS n_checkins
        FROM user_checkins WHERE ts IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
