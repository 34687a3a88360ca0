SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS n_null_ts,
  CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS n_null_coord,
  CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (isfinite(lat) AND isfinite(lon))) AS BIGINT) AS n_non_finite,
  CAST(count(*) FILTER (WHERE isfinite(lat) AND isfinite(lon) AND (abs(lat) > 90 OR abs(lon) > 180)) AS BIGINT) AS n_out_of_range,
  CAST(count(*) FILTER (WHERE lat = 0 AND lon = 0) AS BIGINT) AS n_zero_point,
  CAST(count(*) FILTER (WHERE loc_id IS NULL) AS BIGINT) AS n_null_loc,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, ts, lat, lon, loc_id FROM user_checkins)) AS BIGINT) AS n_repeat_copies,
  CAST(count(*) FILTER (WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) AS BIGINT) AS n_valid
FROM user_checkins
