WITH returns AS (
    SELECT symbol, timeframe, ts, close,
           (close - lag(close) OVER series)::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE * 100 AS r
    FROM ohlc
    WHERE close > 0
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, ts,
       CASE WHEN count(close) OVER recent = 20 THEN avg(close) OVER recent END::DOUBLE AS mean_close,
       CASE WHEN count(r) OVER recent = 20 THEN stddev_samp(r) OVER recent END AS volatility
FROM returns
WINDOW recent AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS 19 PRECEDING)
