SELECT symbol, timeframe, ts, (high - low)::DECIMAL(19,5) AS price_range,
       (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
FROM ohlc
