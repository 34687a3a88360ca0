WITH t0 AS (SELECT user_id, ts, lat, lon, loc_id, 0 AS tile FROM user_checkins WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
m0 AS (SELECT tile, lat AS pivot FROM (
  SELECT tile, lat, row_number() OVER (PARTITION BY tile ORDER BY lat) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t0) WHERE pos = n // 2),
t1 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lat >= m.pivot THEN 1 ELSE 0 END AS tile FROM t0 t JOIN m0 m ON m.tile = t.tile),
m1 AS (SELECT tile, lon AS pivot FROM (
  SELECT tile, lon, row_number() OVER (PARTITION BY tile ORDER BY lon) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t1) WHERE pos = n // 2),
t2 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lon >= m.pivot THEN 1 ELSE 0 END AS tile FROM t1 t JOIN m1 m ON m.tile = t.tile),
m2 AS (SELECT tile, lat AS pivot FROM (
  SELECT tile, lat, row_number() OVER (PARTITION BY tile ORDER BY lat) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t2) WHERE pos = n // 2),
t3 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lat >= m.pivot THEN 1 ELSE 0 END AS tile FROM t2 t JOIN m2 m ON m.tile = t.tile),
m3 AS (SELECT tile, lon AS pivot FROM (
  SELECT tile, lon, row_number() OVER (PARTITION BY tile ORDER BY lon) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t3) WHERE pos = n // 2),
t4 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lon >= m.pivot THEN 1 ELSE 0 END AS tile FROM t3 t JOIN m3 m ON m.tile = t.tile),
m4 AS (SELECT tile, lat AS pivot FROM (
  SELECT tile, lat, row_number() OVER (PARTITION BY tile ORDER BY lat) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t4) WHERE pos = n // 2),
t5 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lat >= m.pivot THEN 1 ELSE 0 END AS tile FROM t4 t JOIN m4 m ON m.tile = t.tile),
m5 AS (SELECT tile, lon AS pivot FROM (
  SELECT tile, lon, row_number() OVER (PARTITION BY tile ORDER BY lon) - 1 AS pos, count(*) OVER (PARTITION BY tile) AS n
  FROM t5) WHERE pos = n // 2),
t6 AS (SELECT t.user_id, t.ts, t.lat, t.lon, t.loc_id,
  t.tile * 2 + CASE WHEN t.lon >= m.pivot THEN 1 ELSE 0 END AS tile FROM t5 t JOIN m5 m ON m.tile = t.tile)
SELECT user_id, ts, lat, lon, loc_id, CAST(tile AS INTEGER) AS tile FROM t6
