SELECT 'day' AS grain, CAST(timezone('UTC', ts) AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS n
FROM user_checkins WHERE ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', CAST(timezone('UTC', ts) AS DATE)) AS DATE), CAST(count(*) AS BIGINT)
FROM user_checkins WHERE ts IS NOT NULL GROUP BY 2
