SELECT symbol, timeframe, ts, close,
       (close - lag(close) OVER series)::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE * 100 AS return_pct,
       close::DOUBLE / nullif(first(close) OVER series, 0)::DOUBLE - 1 AS cumulative_return
FROM ohlc
WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY ts)
