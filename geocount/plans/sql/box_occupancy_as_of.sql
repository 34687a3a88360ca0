WITH snap AS (
  SELECT user_id, ts, lat, lon, loc_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM user_checkins
    WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1),
ok AS (SELECT * FROM search_boxes WHERE NOT (isnan(min_lat) OR isnan(min_lon) OR isnan(max_lat) OR isnan(max_lon))
        AND min_lat <= max_lat AND min_lon <= max_lon)
SELECT b.box_id, CAST(count(s.user_id) AS BIGINT) AS n_users
FROM search_boxes b LEFT JOIN ok ON ok.box_id = b.box_id
LEFT JOIN snap s ON s.lat BETWEEN ok.min_lat AND ok.max_lat AND s.lon BETWEEN ok.min_lon AND ok.max_lon
GROUP BY b.box_id
