WITH rows AS (
  SELECT user_id, ts, lat, lon, row_number() OVER (PARTITION BY user_id ORDER BY ts, loc_id NULLS FIRST, lat, lon) AS i
  FROM user_checkins
  WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
moves AS (
  SELECT b.user_id, epoch_us(b.ts) - epoch_us(a.ts) AS micros, a.user_id IS NOT NULL AND (a.lat <> b.lat OR a.lon <> b.lon) AS moved,
         greatest(0.0, least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS h
  FROM rows b LEFT JOIN rows a ON a.user_id = b.user_id AND a.i = b.i - 1),
lengths AS (SELECT *, CASE WHEN moved THEN 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) END AS km FROM moves)
SELECT user_id, count(km), coalesce(sum(km), 0.0), coalesce(max(km), 0.0),
       count(*) FILTER (km > 5 AND (micros = 0 OR km / (micros / 3.6e9) > 1000))
FROM lengths GROUP BY user_id
