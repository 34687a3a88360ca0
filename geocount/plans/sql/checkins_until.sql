SELECT user_id, ts, lat, lon, loc_id FROM user_checkins WHERE ts <= TIMESTAMPTZ '2022-04-15 00:00:00+00'
