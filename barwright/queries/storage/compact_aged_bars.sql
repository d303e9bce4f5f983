SELECT ts, symbol, timeframe, open, high, low, close, volume,
       ts < TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 7 DAY AS aged
FROM ohlc
