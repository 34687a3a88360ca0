WITH rows AS (
  SELECT user_id, trunc(lat)::INT AS cell_lat, trunc(lon)::INT AS cell_lon,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, loc_id NULLS FIRST, lat, lon) AS i
  FROM user_checkins
  WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.cell_lat, a.cell_lon, b.cell_lat, b.cell_lon, count(*), count(DISTINCT b.user_id)
FROM rows a JOIN rows b ON a.user_id = b.user_id AND b.i = a.i + 1
WHERE a.cell_lat <> b.cell_lat OR a.cell_lon <> b.cell_lon
GROUP BY ALL
