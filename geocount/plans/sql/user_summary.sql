SELECT user_id, CAST(count(*) AS BIGINT) AS n_checkins, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(count(DISTINCT (lat + 0.0, lon + 0.0)) FILTER (WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) AS BIGINT) AS n_places
FROM user_checkins GROUP BY user_id
