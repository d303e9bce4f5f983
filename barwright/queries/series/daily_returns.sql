SELECT symbol, ts, close,
       (close - lag(close) OVER series)::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE * 100 AS return_pct,
       close::DOUBLE / nullif(first(close) OVER series, 0)::DOUBLE - 1 AS cumulative_return
FROM ohlc
WHERE timeframe = '1D' AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 30 DAY
WINDOW series AS (PARTITION BY symbol ORDER BY ts)
QUALIFY return_pct IS NOT NULL
ORDER BY symbol, ts
