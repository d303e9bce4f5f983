SELECT symbol, ts, open, high, low, close, volume
FROM ohlc
WHERE timeframe = '1H' AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 30 DAY
ORDER BY symbol, ts
