WITH ok AS (SELECT * FROM search_boxes WHERE NOT (isnan(min_lat) OR isnan(min_lon) OR isnan(max_lat) OR isnan(max_lon))
        AND min_lat < max_lat AND min_lon < max_lon)
SELECT ok.box_id, u.user_id, u.ts, u.lat, u.lon, u.loc_id
FROM ok JOIN user_checkins u
  ON u.lat > ok.min_lat AND u.lat < ok.max_lat AND u.lon > ok.min_lon AND u.lon < ok.max_lon
WHERE NOT isnan(u.lat) AND NOT isnan(u.lon)
