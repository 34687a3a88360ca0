WITH latest AS (
  SELECT event_id, user_id, ts, lat, lon, loc_id, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, ts DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, loc_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM checkin_feed) WHERE rn = 1)
SELECT event_id, user_id, ts, lat, lon, loc_id, arrived_at FROM latest
