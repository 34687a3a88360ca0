WITH tc AS (
  SELECT 'day' AS grain, strftime(timezone('UTC', ts), '%Y%m%d') AS period FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'month', strftime(timezone('UTC', ts), '%Y%m') FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'year', strftime(timezone('UTC', ts), '%Y') FROM user_checkins WHERE ts IS NOT NULL
  UNION ALL SELECT 'hour', strftime(timezone('UTC', ts), '%H') FROM user_checkins WHERE ts IS NOT NULL)
SELECT grain, period, CAST(count(*) AS BIGINT) AS n FROM tc GROUP BY grain, period
