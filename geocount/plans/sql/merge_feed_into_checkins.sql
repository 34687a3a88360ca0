WITH latest AS (
  SELECT event_id, user_id, ts, lat, lon, loc_id, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, ts DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, loc_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM checkin_feed) WHERE rn = 1),
fresh AS (
  SELECT l.user_id, l.ts, l.lat, l.lon, l.loc_id FROM latest l
  WHERE NOT EXISTS (
    SELECT 1 FROM user_checkins u
    WHERE u.user_id IS NOT DISTINCT FROM l.user_id AND u.ts IS NOT DISTINCT FROM l.ts
      AND u.lat IS NOT DISTINCT FROM l.lat AND u.lon IS NOT DISTINCT FROM l.lon
      AND u.loc_id IS NOT DISTINCT FROM l.loc_id))
SELECT user_id, ts, lat, lon, loc_id FROM user_checkins
UNION ALL
SELECT user_id, ts, lat, lon, loc_id FROM fresh
