WITH cuts AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2022-04-01 00:00:00+00', TIMESTAMPTZ '2022-04-30 00:00:00+00', INTERVAL 1 DAY)) AS cutoff),
snap AS (
  SELECT cutoff, user_id, lat, lon FROM (
    SELECT c.cutoff, u.*, row_number() OVER (
      PARTITION BY c.cutoff, u.user_id ORDER BY u.ts DESC, u.loc_id DESC NULLS LAST, u.lat DESC, u.lon DESC) AS rn
    FROM cuts c JOIN user_checkins u ON u.ts <= c.cutoff
    WHERE u.ts IS NOT NULL AND isfinite(u.lat) AND isfinite(u.lon) AND abs(u.lat) <= 90 AND abs(u.lon) <= 180) WHERE rn = 1),
pts AS (SELECT cutoff, lat + 0.0 AS lat, lon + 0.0 AS lon FROM snap GROUP BY 1, 2, 3),
mw_a AS (
  SELECT cutoff, lat, lon, radians(lat) AS f1, radians(lon) AS l1, (5.0 / 2) / 6371.0 AS d, radians(270.0) AS b FROM pts),
mw_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mw_a),
mw AS (
  SELECT cutoff, lat, lon, degrees(f2) AS mw_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mw_lon
  FROM mw_b),
ms_a AS (
  SELECT cutoff, lat, lon, radians(mw_lat) AS f1, radians(mw_lon) AS l1, (5.0 / 2) / 6371.0 AS d, radians(180.0) AS b FROM mw),
ms_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM ms_a),
ms AS (
  SELECT cutoff, lat, lon, degrees(f2) AS ms_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS ms_lon
  FROM ms_b),
me_a AS (
  SELECT cutoff, lat, lon, ms_lat, ms_lon, radians(ms_lat) AS f1, radians(ms_lon) AS l1, (5.0) / 6371.0 AS d, radians(90.0) AS b FROM ms),
me_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM me_a),
me AS (
  SELECT cutoff, lat, lon, ms_lat, ms_lon, degrees(f2) AS me_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS me_lon
  FROM me_b),
mn_a AS (
  SELECT cutoff, lat, lon, ms_lat, ms_lon, radians(me_lat) AS f1, radians(me_lon) AS l1, (5.0) / 6371.0 AS d, radians(0.0) AS b FROM me),
mn_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mn_a),
mn AS (
  SELECT cutoff, lat, lon, ms_lat, ms_lon, degrees(f2) AS mn_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mn_lon
  FROM mn_b),
box AS (
  SELECT cutoff, lat, lon, ms_lat AS min_lat, ms_lon AS min_lon, mn_lat AS max_lat, mn_lon AS max_lon FROM mn),
cnt AS (
  SELECT b.cutoff, b.lat, b.lon, count(q.lat) AS n_nb
  FROM box b LEFT JOIN pts q
    ON q.cutoff = b.cutoff AND q.lat BETWEEN b.min_lat AND b.max_lat AND q.lon BETWEEN b.min_lon AND b.max_lon
   AND NOT (q.lat = b.lat AND q.lon = b.lon)
  GROUP BY b.cutoff, b.lat, b.lon),
per AS (SELECT s.cutoff, c.n_nb FROM snap s JOIN cnt c ON s.cutoff = c.cutoff AND s.lat + 0.0 = c.lat AND s.lon + 0.0 = c.lon)
SELECT k.cutoff, CAST(count(p.n_nb) AS BIGINT) AS n_users, CAST(coalesce(sum(p.n_nb), 0) AS BIGINT) AS sum_neighbors,
       CAST(max(p.n_nb) AS BIGINT) AS max_neighbors, CAST(count(*) FILTER (WHERE p.n_nb = 0) AS BIGINT) AS n_zero
FROM cuts k LEFT JOIN per p ON p.cutoff = k.cutoff GROUP BY k.cutoff
