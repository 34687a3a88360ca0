WITH latest AS (
  SELECT event_id, user_id, ts, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, ts DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, loc_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM checkin_feed) WHERE rn = 1),
events AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS i,
         lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_ts
  FROM latest WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
boxes AS (
  SELECT DISTINCT box_id, min_lat, min_lon, max_lat, max_lon FROM search_boxes
  WHERE NOT (isnan(min_lat) OR isnan(min_lon) OR isnan(max_lat) OR isnan(max_lon))),
inside AS (
  SELECT b.box_id, e.*, e.i - row_number() OVER (PARTITION BY b.box_id, e.user_id ORDER BY e.i) AS visit
  FROM boxes b JOIN events e ON e.lat BETWEEN b.min_lat AND b.max_lat AND e.lon BETWEEN b.min_lon AND b.max_lon)
SELECT box_id, arg_min(event_id, i), user_id, min(ts), max(ts), arg_max(struct_pack(t := next_ts), i).t, count(*)
FROM inside GROUP BY box_id, user_id, visit
