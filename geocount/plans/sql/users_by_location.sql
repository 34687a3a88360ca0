WITH snap AS (
  SELECT user_id, ts, lat, lon, loc_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM user_checkins
    WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1)
SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, list(DISTINCT user_id ORDER BY user_id) AS user_ids,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM snap GROUP BY 1, 2
