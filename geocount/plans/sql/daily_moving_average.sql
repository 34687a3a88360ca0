WITH d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
           FROM user_checkins WHERE ts IS NOT NULL GROUP BY 1)
SELECT day, n, CASE WHEN count(n) OVER w = 7 THEN avg(n) OVER w END AS avg7
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
