WITH left10 AS MATERIALIZED (FROM (SELECT strftime(timezone('UTC', ts), '%Y%m') AS month, lat, lon, user_id FROM user_checkins
         WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)),
free10 AS MATERIALIZED (SELECT month, 10 AS level, trunc(lat * 1024) AS a, trunc(lon * 1024) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left10 GROUP BY ALL HAVING users >= 10),
left9 AS MATERIALIZED (FROM (SELECT l.* FROM left10 l ANTI JOIN free10 f ON l.month = f.month AND trunc(l.lat * 1024) = f.a AND trunc(l.lon * 1024) = f.o)),
free9 AS MATERIALIZED (SELECT month, 9 AS level, trunc(lat * 512) AS a, trunc(lon * 512) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left9 GROUP BY ALL HAVING users >= 10),
left8 AS MATERIALIZED (FROM (SELECT l.* FROM left9 l ANTI JOIN free9 f ON l.month = f.month AND trunc(l.lat * 512) = f.a AND trunc(l.lon * 512) = f.o)),
free8 AS MATERIALIZED (SELECT month, 8 AS level, trunc(lat * 256) AS a, trunc(lon * 256) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left8 GROUP BY ALL HAVING users >= 10),
left7 AS MATERIALIZED (FROM (SELECT l.* FROM left8 l ANTI JOIN free8 f ON l.month = f.month AND trunc(l.lat * 256) = f.a AND trunc(l.lon * 256) = f.o)),
free7 AS MATERIALIZED (SELECT month, 7 AS level, trunc(lat * 128) AS a, trunc(lon * 128) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left7 GROUP BY ALL HAVING users >= 10),
left6 AS MATERIALIZED (FROM (SELECT l.* FROM left7 l ANTI JOIN free7 f ON l.month = f.month AND trunc(l.lat * 128) = f.a AND trunc(l.lon * 128) = f.o)),
free6 AS MATERIALIZED (SELECT month, 6 AS level, trunc(lat * 64) AS a, trunc(lon * 64) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left6 GROUP BY ALL HAVING users >= 10),
left5 AS MATERIALIZED (FROM (SELECT l.* FROM left6 l ANTI JOIN free6 f ON l.month = f.month AND trunc(l.lat * 64) = f.a AND trunc(l.lon * 64) = f.o)),
free5 AS MATERIALIZED (SELECT month, 5 AS level, trunc(lat * 32) AS a, trunc(lon * 32) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left5 GROUP BY ALL HAVING users >= 10),
left4 AS MATERIALIZED (FROM (SELECT l.* FROM left5 l ANTI JOIN free5 f ON l.month = f.month AND trunc(l.lat * 32) = f.a AND trunc(l.lon * 32) = f.o)),
free4 AS MATERIALIZED (SELECT month, 4 AS level, trunc(lat * 16) AS a, trunc(lon * 16) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left4 GROUP BY ALL HAVING users >= 10),
left3 AS MATERIALIZED (FROM (SELECT l.* FROM left4 l ANTI JOIN free4 f ON l.month = f.month AND trunc(l.lat * 16) = f.a AND trunc(l.lon * 16) = f.o)),
free3 AS MATERIALIZED (SELECT month, 3 AS level, trunc(lat * 8) AS a, trunc(lon * 8) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left3 GROUP BY ALL HAVING users >= 10),
left2 AS MATERIALIZED (FROM (SELECT l.* FROM left3 l ANTI JOIN free3 f ON l.month = f.month AND trunc(l.lat * 8) = f.a AND trunc(l.lon * 8) = f.o)),
free2 AS MATERIALIZED (SELECT month, 2 AS level, trunc(lat * 4) AS a, trunc(lon * 4) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left2 GROUP BY ALL HAVING users >= 10),
left1 AS MATERIALIZED (FROM (SELECT l.* FROM left2 l ANTI JOIN free2 f ON l.month = f.month AND trunc(l.lat * 4) = f.a AND trunc(l.lon * 4) = f.o)),
free1 AS MATERIALIZED (SELECT month, 1 AS level, trunc(lat * 2) AS a, trunc(lon * 2) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left1 GROUP BY ALL HAVING users >= 10),
left0 AS MATERIALIZED (FROM (SELECT l.* FROM left1 l ANTI JOIN free1 f ON l.month = f.month AND trunc(l.lat * 2) = f.a AND trunc(l.lon * 2) = f.o)),
free0 AS MATERIALIZED (SELECT month, 0 AS level, trunc(lat * 1) AS a, trunc(lon * 1) AS o, count(*) AS n, count(DISTINCT user_id) AS users
  FROM left0 GROUP BY ALL HAVING users >= 10)
SELECT month, level, a::INT, o::INT, n, users FROM (
  FROM free10
  UNION ALL FROM free9
  UNION ALL FROM free8
  UNION ALL FROM free7
  UNION ALL FROM free6
  UNION ALL FROM free5
  UNION ALL FROM free4
  UNION ALL FROM free3
  UNION ALL FROM free2
  UNION ALL FROM free1
  UNION ALL FROM free0)
