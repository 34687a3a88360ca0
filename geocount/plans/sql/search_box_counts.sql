WITH ok AS (SELECT * FROM search_boxes WHERE NOT (isnan(min_lat) OR isnan(min_lon) OR isnan(max_lat) OR isnan(max_lon))
        AND min_lat <= max_lat AND min_lon <= max_lon),
hits AS (
  SELECT ok.box_id, count(*) AS n, count(DISTINCT u.user_id) AS nu
  FROM ok JOIN user_checkins u
    ON u.lat BETWEEN ok.min_lat AND ok.max_lat AND u.lon BETWEEN ok.min_lon AND ok.max_lon
  WHERE NOT isnan(u.lat) AND NOT isnan(u.lon)
  GROUP BY ok.box_id)
SELECT b.box_id, CAST(coalesce(h.n, 0) AS BIGINT) AS n_checkins, CAST(coalesce(h.nu, 0) AS BIGINT) AS n_users
FROM search_boxes b LEFT JOIN hits h ON h.box_id = b.box_id
