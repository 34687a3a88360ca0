WITH r AS (
  SELECT request_id,
         regexp_replace(dt, '^[ \t]+|[ \t]+$', '', 'g') AS d,
         regexp_replace(km, '^[ \t]+|[ \t]+$', '', 'g') AS k
  FROM neighbor_requests),
v AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN timezone('UTC', try_strptime(d, '%Y%m%d'))
         WHEN regexp_full_match(d, '[0-9]{14}') THEN timezone('UTC', try_strptime(d, '%Y%m%d%H%M%S')) END AS cutoff,
    CASE WHEN regexp_full_match(k, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k AS DOUBLE) END AS km
  FROM r),
req AS (SELECT request_id, cutoff, km FROM v WHERE cutoff IS NOT NULL AND km IS NOT NULL AND isfinite(km) AND km > 0),
snap AS (
  SELECT request_id, km, user_id, lat, lon FROM (
    SELECT q.request_id, q.km, u.*, row_number() OVER (
      PARTITION BY q.request_id, u.user_id ORDER BY u.ts DESC, u.loc_id DESC NULLS LAST, u.lat DESC, u.lon DESC) AS rn
    FROM req q JOIN user_checkins u ON u.ts <= q.cutoff
    WHERE u.ts IS NOT NULL AND isfinite(u.lat) AND isfinite(u.lon) AND abs(u.lat) <= 90 AND abs(u.lon) <= 180) WHERE rn = 1),
pts AS (SELECT request_id, km, lat + 0.0 AS lat, lon + 0.0 AS lon FROM snap GROUP BY 1, 2, 3, 4),
mw_a AS (
  SELECT request_id, lat, lon, km, radians(lat) AS f1, radians(lon) AS l1, (km / 2) / 6371.0 AS d, radians(270.0) AS b FROM pts),
mw_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mw_a),
mw AS (
  SELECT request_id, lat, lon, km, degrees(f2) AS mw_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mw_lon
  FROM mw_b),
ms_a AS (
  SELECT request_id, lat, lon, km, radians(mw_lat) AS f1, radians(mw_lon) AS l1, (km / 2) / 6371.0 AS d, radians(180.0) AS b FROM mw),
ms_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM ms_a),
ms AS (
  SELECT request_id, lat, lon, km, degrees(f2) AS ms_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS ms_lon
  FROM ms_b),
me_a AS (
  SELECT request_id, lat, lon, km, ms_lat, ms_lon, radians(ms_lat) AS f1, radians(ms_lon) AS l1, (km) / 6371.0 AS d, radians(90.0) AS b FROM ms),
me_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM me_a),
me AS (
  SELECT request_id, lat, lon, km, ms_lat, ms_lon, degrees(f2) AS me_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS me_lon
  FROM me_b),
mn_a AS (
  SELECT request_id, lat, lon, km, ms_lat, ms_lon, radians(me_lat) AS f1, radians(me_lon) AS l1, (km) / 6371.0 AS d, radians(0.0) AS b FROM me),
mn_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mn_a),
mn AS (
  SELECT request_id, lat, lon, km, ms_lat, ms_lon, degrees(f2) AS mn_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mn_lon
  FROM mn_b),
box AS (
  SELECT request_id, lat, lon, km, ms_lat AS min_lat, ms_lon AS min_lon, mn_lat AS max_lat, mn_lon AS max_lon FROM mn),
cnt AS (
  SELECT b.request_id, b.lat, b.lon, count(q.lat) AS n_nb
  FROM box b LEFT JOIN pts q
    ON q.request_id = b.request_id AND q.lat BETWEEN b.min_lat AND b.max_lat AND q.lon BETWEEN b.min_lon AND b.max_lon
   AND NOT (q.lat = b.lat AND q.lon = b.lon)
  GROUP BY b.request_id, b.lat, b.lon)
SELECT s.request_id, s.user_id, CAST(c.n_nb AS BIGINT) AS n_neighbors
FROM snap s JOIN cnt c ON s.request_id = c.request_id AND s.lat + 0.0 = c.lat AND s.lon + 0.0 = c.lon
