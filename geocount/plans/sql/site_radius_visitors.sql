WITH s AS (SELECT site_id, lat, lon, km FROM probe_sites),
ok AS (SELECT * FROM s WHERE lat IS NOT NULL AND lon IS NOT NULL AND km > 0),
hits AS (
  SELECT ok.site_id, count(u.user_id) AS n, count(DISTINCT u.user_id) AS nu
  FROM ok LEFT JOIN user_checkins u
    ON u.ts IS NOT NULL AND isfinite(u.lat) AND isfinite(u.lon) AND abs(u.lat) <= 90 AND abs(u.lon) <= 180
   AND 2 * 6371.0 * atan2(sqrt(greatest(0.0, least(1.0, pow(sin((radians(u.lat) - radians(ok.lat)) / 2), 2) + cos(radians(ok.lat)) * cos(radians(u.lat)) * pow(sin((radians(u.lon) - radians(ok.lon)) / 2), 2)))), sqrt(1 - greatest(0.0, least(1.0, pow(sin((radians(u.lat) - radians(ok.lat)) / 2), 2) + cos(radians(ok.lat)) * cos(radians(u.lat)) * pow(sin((radians(u.lon) - radians(ok.lon)) / 2), 2))))) <= ok.km
  GROUP BY ok.site_id)
SELECT s.site_id, CAST(h.n AS BIGINT) AS n_checkins, CAST(h.nu AS BIGINT) AS n_users
FROM s LEFT JOIN hits h ON h.site_id = s.site_id
