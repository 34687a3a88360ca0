WITH s AS (SELECT site_id, lat, lon, km FROM probe_sites),
mw_a AS (
  SELECT site_id, km, radians(lat) AS f1, radians(lon) AS l1, (km / 2) / 6371.0 AS d, radians(270.0) AS b FROM s),
mw_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mw_a),
mw AS (
  SELECT site_id, km, degrees(f2) AS mw_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mw_lon
  FROM mw_b),
ms_a AS (
  SELECT site_id, km, radians(mw_lat) AS f1, radians(mw_lon) AS l1, (km / 2) / 6371.0 AS d, radians(180.0) AS b FROM mw),
ms_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM ms_a),
ms AS (
  SELECT site_id, km, degrees(f2) AS ms_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS ms_lon
  FROM ms_b),
me_a AS (
  SELECT site_id, km, ms_lat, ms_lon, radians(ms_lat) AS f1, radians(ms_lon) AS l1, (km) / 6371.0 AS d, radians(90.0) AS b FROM ms),
me_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM me_a),
me AS (
  SELECT site_id, km, ms_lat, ms_lon, degrees(f2) AS me_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS me_lon
  FROM me_b),
mn_a AS (
  SELECT site_id, km, ms_lat, ms_lon, radians(me_lat) AS f1, radians(me_lon) AS l1, (km) / 6371.0 AS d, radians(0.0) AS b FROM me),
mn_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mn_a),
mn AS (
  SELECT site_id, km, ms_lat, ms_lon, degrees(f2) AS mn_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mn_lon
  FROM mn_b),
box AS (
  SELECT site_id, km, ms_lat AS min_lat, ms_lon AS min_lon, mn_lat AS max_lat, mn_lon AS max_lon FROM mn)
SELECT s.site_id,
  CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.km > 0 THEN b.min_lat END AS min_lat,
  CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.km > 0 THEN b.min_lon END AS min_lon,
  CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.km > 0 THEN b.max_lat END AS max_lat,
  CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.km > 0 THEN b.max_lon END AS max_lon
FROM s JOIN box b ON b.site_id = s.site_id
