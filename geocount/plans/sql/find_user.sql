SELECT user_id, ts, lat, lon, loc_id FROM user_checkins WHERE user_id = 4242
