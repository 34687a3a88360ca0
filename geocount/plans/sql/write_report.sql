WITH grid AS (
  SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS n
  FROM user_checkins WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2)
SELECT 1 AS line_no, 'locationX;locationY;number of checkins' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY n DESC, cell_lat, cell_lon) AS INTEGER),
       CAST(cell_lat AS VARCHAR) || ';' || CAST(cell_lon AS VARCHAR) || ';' || CAST(n AS VARCHAR)
FROM grid
