WITH snap AS (
  SELECT user_id, ts, lat, lon, loc_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM user_checkins
    WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1),
pts AS (SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, count(*) AS n_users FROM snap GROUP BY 1, 2),
rad AS (
  SELECT p.lat, p.lon, sum(q.n_users) - 1 AS n_rad
  FROM pts p JOIN pts q ON 2 * 6371.0 * atan2(sqrt(greatest(0.0, least(1.0, pow(sin((radians(q.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin((radians(q.lon) - radians(p.lon)) / 2), 2)))), sqrt(1 - greatest(0.0, least(1.0, pow(sin((radians(q.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin((radians(q.lon) - radians(p.lon)) / 2), 2))))) <= 5.0
  GROUP BY p.lat, p.lon)
SELECT s.user_id, CAST(r.n_rad AS BIGINT) AS n_users
FROM snap s JOIN rad r ON s.lat + 0.0 = r.lat AND s.lon + 0.0 = r.lon
