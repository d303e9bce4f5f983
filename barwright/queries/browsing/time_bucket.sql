SELECT symbol, timeframe, ts, time_bucket(INTERVAL 3 HOUR, ts) AS three_hours_start,
       date_trunc('week', ts) AS week_start, date_trunc('month', ts) AS month_start
FROM ohlc
