WITH grid AS (
  SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS n
  FROM user_checkins WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2),
hot AS (SELECT cell_lat, cell_lon, n, n * 100.0 / (SELECT sum(n) FROM grid) AS pct FROM grid
        WHERE n * 1000 >= (SELECT sum(n) FROM grid)),
m AS (SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon,
             strftime(timezone('UTC', ts), '%Y%m') AS month, CAST(count(*) AS BIGINT) AS n
      FROM user_checkins WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) GROUP BY 1, 2, 3)
SELECT m.cell_lat, m.cell_lon, m.month, m.n FROM m JOIN hot USING (cell_lat, cell_lon)
