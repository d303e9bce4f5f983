SELECT symbol, ts, timezone('Europe/Berlin', ts)::DATE AS session_date, open, high, low, close, volume
FROM ohlc
WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9
