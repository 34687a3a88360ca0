WITH snap AS (
  SELECT user_id, lat, lon FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM user_checkins
    WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1),
pairs AS (
  SELECT a.user_id, b.user_id AS other_user_id,
         greatest(0.0, least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS h
  FROM snap a JOIN snap b ON a.user_id <> b.user_id),
ranked AS (
  SELECT user_id, other_user_id, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS km,
         row_number() OVER (PARTITION BY user_id ORDER BY km, other_user_id) AS rank
  FROM pairs)
SELECT user_id, rank::INT, other_user_id, km FROM ranked WHERE rank <= 5
