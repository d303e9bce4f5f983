SELECT symbol, ts, timezone('Europe/Berlin', ts)::DATE AS session_date,
       hour(timezone('Europe/Berlin', ts))::INT AS local_hour, local_hour >= 9 AS is_open
FROM ohlc
WHERE timeframe = '1m'
