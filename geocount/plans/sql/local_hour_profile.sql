WITH zones AS (
  SELECT user_id, trim(home_zone, ' ') AS zone FROM user_zones
  WHERE trim(home_zone, ' ') IN (SELECT name FROM pg_timezone_names())),
local AS (
  SELECT c.user_id, z.zone, c.ts AT TIME ZONE coalesce(z.zone, 'UTC') AS t
  FROM user_checkins c LEFT JOIN zones z USING (user_id) WHERE c.ts IS NOT NULL)
SELECT zone, isodow(t)::INT, hour(t)::INT, count(*), count(DISTINCT user_id) FROM local GROUP BY ALL
