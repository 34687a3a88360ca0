WITH top AS (
  SELECT user_id, n_checkins, CAST(row_number() OVER (ORDER BY n_checkins DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n_checkins FROM user_checkins GROUP BY user_id))
SELECT rank, user_id, n_checkins FROM top WHERE rank <= 100
