WITH h AS (SELECT strftime(timezone('UTC', ts), '%H') AS hour, CAST(count(*) AS BIGINT) AS n
           FROM user_checkins WHERE ts IS NOT NULL GROUP BY 1)
SELECT hour, n, CAST(round_even(n * 100.0 / (SELECT sum(n) FROM h), 0) AS INTEGER) AS pct FROM h
