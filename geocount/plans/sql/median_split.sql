WITH kept AS (SELECT * FROM user_checkins WHERE lat IS NOT NULL AND NOT isnan(lat)),
piv AS (SELECT lat AS pivot FROM (
  SELECT lat, row_number() OVER (ORDER BY lat) - 1 AS pos, count(*) OVER () AS n FROM kept) WHERE pos = n // 2)
SELECT k.user_id, k.ts, k.lat, k.lon, k.loc_id, p.pivot,
       CAST(CASE WHEN k.lat < p.pivot THEN -1 WHEN k.lat = p.pivot THEN 0 ELSE 1 END AS INTEGER) AS side
FROM kept k, piv p
