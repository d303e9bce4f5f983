SELECT symbol, ts, timeframe, open, high, low, close, volume
FROM ohlc
WHERE ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 7 DAY
ORDER BY symbol, ts, timeframe
