WITH rows AS (
  SELECT DISTINCT user_id, ts, lat + 0.0 AS lat, lon + 0.0 AS lon FROM user_checkins
  WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.user_id, b.user_id, count(*), min(least(a.ts, b.ts)), max(greatest(a.ts, b.ts))
FROM rows a JOIN rows b ON a.lat = b.lat AND a.lon = b.lon AND a.user_id < b.user_id
 AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 3600000000
GROUP BY a.user_id, b.user_id
