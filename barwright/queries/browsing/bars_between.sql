SELECT symbol, ts, open, high, low, close, volume
FROM ohlc
WHERE timeframe = '1H' AND ts BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' AND TIMESTAMPTZ '2024-11-30 00:00:00+00'
ORDER BY symbol, ts
