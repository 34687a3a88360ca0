SELECT user_id, ts, lat, lon, loc_id,
  strftime(timezone('UTC', ts), '%Y') AS year, strftime(timezone('UTC', ts), '%m') AS month, strftime(timezone('UTC', ts), '%Y%m') AS year_month,
  strftime(timezone('UTC', ts), '%Y%m%d') AS date, strftime(timezone('UTC', ts), '%H%M%S') AS time, strftime(timezone('UTC', ts), '%H') AS hour,
  strftime(timezone('UTC', ts), '%M') AS minute, strftime(timezone('UTC', ts), '%S') AS second, strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS stamp
FROM user_checkins
