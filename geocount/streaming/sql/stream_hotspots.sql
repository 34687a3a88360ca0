WITH cells AS (
WITH latest AS (
  SELECT event_id, user_id, ts, lat, lon, loc_id, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, ts DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, loc_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM checkin_feed) WHERE rn = 1)
SELECT CAST(trunc(lat) AS INTEGER) AS cell_lat, CAST(trunc(lon) AS INTEGER) AS cell_lon, CAST(count(*) AS BIGINT) AS n
FROM latest WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2)
SELECT cell_lat, cell_lon, n, 100.0 * n / (SELECT sum(n) FROM cells) FROM cells WHERE 1000 * n >= (SELECT sum(n) FROM cells)
