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
  FROM p)
SELECT line_id, user_id, ts, lat, lon, loc_id FROM r WHERE reason IS NULL
