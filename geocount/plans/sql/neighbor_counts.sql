WITH snap AS (
  SELECT user_id, ts, lat, lon, loc_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY ts DESC, loc_id DESC NULLS LAST, lat DESC, lon DESC) AS rn
    FROM user_checkins
    WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00') WHERE rn = 1),
pts AS (SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, count(*) AS n_users FROM snap GROUP BY 1, 2),
mw_a AS (
  SELECT lat, lon, n_users, radians(lat) AS f1, radians(lon) AS l1, (5.0 / 2) / 6371.0 AS d, radians(270.0) AS b FROM pts),
mw_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mw_a),
mw AS (
  SELECT lat, lon, n_users, degrees(f2) AS mw_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mw_lon
  FROM mw_b),
ms_a AS (
  SELECT lat, lon, n_users, radians(mw_lat) AS f1, radians(mw_lon) AS l1, (5.0 / 2) / 6371.0 AS d, radians(180.0) AS b FROM mw),
ms_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM ms_a),
ms AS (
  SELECT lat, lon, n_users, degrees(f2) AS ms_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS ms_lon
  FROM ms_b),
me_a AS (
  SELECT lat, lon, n_users, ms_lat, ms_lon, radians(ms_lat) AS f1, radians(ms_lon) AS l1, (5.0) / 6371.0 AS d, radians(90.0) AS b FROM ms),
me_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM me_a),
me AS (
  SELECT lat, lon, n_users, ms_lat, ms_lon, degrees(f2) AS me_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS me_lon
  FROM me_b),
mn_a AS (
  SELECT lat, lon, n_users, ms_lat, ms_lon, radians(me_lat) AS f1, radians(me_lon) AS l1, (5.0) / 6371.0 AS d, radians(0.0) AS b FROM me),
mn_b AS (
  SELECT *, asin(greatest(-1.0, least(1.0, sin(f1) * cos(d) + cos(f1) * sin(d) * cos(b)))) AS f2 FROM mn_a),
mn AS (
  SELECT lat, lon, n_users, ms_lat, ms_lon, degrees(f2) AS mn_lat,
         degrees(l1 + atan2(sin(b) * sin(d) * cos(f1), cos(d) - sin(f1) * sin(f2))) AS mn_lon
  FROM mn_b),
box AS (
  SELECT lat, lon, n_users, ms_lat AS min_lat, ms_lon AS min_lon, mn_lat AS max_lat, mn_lon AS max_lon FROM mn),
cnt AS (
  SELECT b.lat, b.lon, b.n_users, count(q.lat) AS n_nb, coalesce(sum(q.n_users), 0) AS q_users
  FROM box b LEFT JOIN pts q
    ON q.lat BETWEEN b.min_lat AND b.max_lat AND q.lon BETWEEN b.min_lon AND b.max_lon
   AND NOT (q.lat = b.lat AND q.lon = b.lon)
  GROUP BY b.lat, b.lon, b.n_users)
SELECT s.user_id, CAST(c.n_nb AS BIGINT) AS n_neighbors
FROM snap s JOIN cnt c ON s.lat + 0.0 = c.lat AND s.lon + 0.0 = c.lon
