SELECT DISTINCT user_id, ts, lat, lon, loc_id FROM user_checkins
