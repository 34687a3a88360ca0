SELECT user_id, ts, lat, lon, loc_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
  FROM user_checkins WHERE ts IS NOT NULL AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1
