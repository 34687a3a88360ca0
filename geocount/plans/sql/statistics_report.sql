WITH tc AS (
  SELECT 'day' AS grain, strftime(timezone('UTC', ts), '%Y%m%d') AS period FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'month', strftime(timezone('UTC', ts), '%Y%m') FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'year', strftime(timezone('UTC', ts), '%Y') FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'hour', strftime(timezone('UTC', ts), '%H') FROM user_checkins WHERE ts IS NOT NULL), top AS (
  SELECT user_id, n_checkins, CAST(row_number() OVER (ORDER BY n_checkins DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n_checkins FROM user_checkins GROUP BY user_id)), grid AS (
  SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS n
  FROM user_checkins WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2),
g AS (SELECT count(*) AS n, count(DISTINCT user_id) AS nu, min(ts) AS lo, max(ts) AS hi FROM user_checkins)
SELECT 'stats_global' AS report, 'number of lines' AS key, CAST(n AS VARCHAR) AS value FROM g
UNION ALL SELECT 'stats_global', 'number of users', CAST(nu AS VARCHAR) FROM g
UNION ALL SELECT 'stats_global', 'minimal datetime', strftime(timezone('UTC', lo), '%Y%m%d%H%M%S') FROM g
UNION ALL SELECT 'stats_global', 'maximal datetime', strftime(timezone('UTC', hi), '%Y%m%d%H%M%S') FROM g
UNION ALL SELECT CASE grain WHEN 'day' THEN 'sums_yyyymmdd' WHEN 'month' THEN 'sums_yyyymm'
                            WHEN 'year' THEN 'sums_yyyy' ELSE 'sums_hh' END, period, CAST(count(*) AS VARCHAR)
          FROM tc GROUP BY grain, period
UNION ALL SELECT 'sums_user_top100', CAST(user_id AS VARCHAR), CAST(n_checkins AS VARCHAR) FROM top WHERE rank <= 100
UNION ALL SELECT 'sums_location', CAST(cell_lat AS VARCHAR) || ';' || CAST(cell_lon AS VARCHAR), CAST(n AS VARCHAR) FROM grid
