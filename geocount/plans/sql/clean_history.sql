WITH t AS (
  SELECT line_id, file_name, line_no, value, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s
  FROM checkin_lines),
f AS (SELECT *, regexp_split_to_array(s, '[ \t]+') AS parts FROM t),
p AS (
  SELECT line_id, file_name, line_no, value, s, len(parts) AS n,
    CASE WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(parts[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN timezone('UTC', try_strptime(parts[2], '%Y-%m-%dT%H:%M:%SZ')) END AS ts,
    CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(parts[3] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(parts[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(parts[4] AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(parts[5], '-?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS loc_id
  FROM f),
r AS (
  SELECT *, CASE
    WHEN s IS NULL OR s = '' THEN 'blank line'
    WHEN n <> 5 THEN 'expected 5 fields, found ' || CAST(n AS VARCHAR)
    WHEN user_id IS NULL THEN 'bad user id'
    WHEN ts IS NULL THEN 'bad instant'
    WHEN lat IS NULL THEN 'bad latitude'
    WHEN lon IS NULL THEN 'bad longitude'
    WHEN loc_id IS NULL THEN 'bad venue id' END AS reason
  FROM p),
latest AS (
  SELECT event_id, user_id, ts, lat, lon, loc_id, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST, ts DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, loc_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM checkin_feed) WHERE rn = 1),
source AS (
  SELECT user_id, ts, lat + 0.0 AS lat, lon + 0.0 AS lon, loc_id FROM user_checkins
  UNION ALL SELECT user_id, ts, lat + 0.0, lon + 0.0, loc_id FROM r WHERE reason IS NULL
  UNION ALL SELECT user_id, ts, lat + 0.0, lon + 0.0, loc_id FROM latest),
rows AS (SELECT *, coalesce(isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180, false) AS valid FROM source),
venues AS (
  SELECT loc_id, lat, lon FROM (
    SELECT loc_id, lat, lon, row_number() OVER (PARTITION BY loc_id ORDER BY count(*) DESC, lat, lon) AS i
    FROM rows WHERE valid AND loc_id IS NOT NULL GROUP BY loc_id, lat, lon) WHERE i = 1),
restored AS (
  SELECT r.user_id, r.ts, CASE WHEN valid THEN r.lat ELSE v.lat END AS lat, CASE WHEN valid THEN r.lon ELSE v.lon END AS lon, r.loc_id
  FROM rows r LEFT JOIN venues v ON r.loc_id = v.loc_id)
SELECT user_id, ts, lat, lon, loc_id, count(*) FROM restored WHERE ts IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
