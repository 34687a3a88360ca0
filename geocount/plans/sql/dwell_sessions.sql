WITH rows AS (
  SELECT user_id, ts, loc_id, lat + 0.0 AS lat, lon + 0.0 AS lon,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, loc_id NULLS FIRST, lat, lon) AS i
  FROM user_checkins
  WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
steps AS (
  SELECT b.*, (a.i IS NULL OR a.lat <> b.lat OR a.lon <> b.lon)::INT AS starts
  FROM rows b LEFT JOIN rows a ON a.user_id = b.user_id AND a.i = b.i - 1),
visits AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY i) AS visit_no FROM steps)
SELECT user_id, visit_no::BIGINT AS visit_no, min(lat), min(lon), min(ts), max(ts), count(*)
FROM visits GROUP BY user_id, visit_no
