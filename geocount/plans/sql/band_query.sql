WITH bands AS (
  SELECT box_id, 'lat' AS axis, min_lat AS lo, max_lat AS hi FROM search_boxes
  UNION ALL SELECT box_id, 'lon', min_lon, max_lon FROM search_boxes),
vals AS (SELECT 'lat' AS axis, lat AS v FROM user_checkins UNION ALL SELECT 'lon', lon FROM user_checkins),
hits AS (
  SELECT b.box_id, b.axis, count(*) AS n FROM bands b JOIN vals x ON x.axis = b.axis AND x.v BETWEEN b.lo AND b.hi
  WHERE NOT isnan(b.lo) AND NOT isnan(b.hi) AND b.lo <= b.hi AND NOT isnan(x.v)
  GROUP BY b.box_id, b.axis)
SELECT b.box_id, b.axis, CAST(coalesce(h.n, 0) AS BIGINT) AS n_rows
FROM bands b LEFT JOIN hits h ON h.box_id = b.box_id AND h.axis = b.axis
