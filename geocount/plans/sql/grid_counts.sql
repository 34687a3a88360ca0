WITH grid AS (
  SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS n
  FROM user_checkins WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2)
SELECT cell_lat, cell_lon, n FROM grid
