WITH three_hourly AS (
    SELECT symbol, '3H' AS timeframe, time_bucket(INTERVAL 3 HOUR, b.ts) AS ts,
           first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume
    FROM ohlc b
    WHERE b.timeframe = '1H'
    GROUP BY 1, 3
), candles AS (
    FROM three_hourly WHERE ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 30 DAY
    UNION ALL BY NAME
    FROM ohlc WHERE timeframe = '1D' AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 180 DAY
)
SELECT *, (high - low)::DECIMAL(19,5) AS price_range,
       (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct,
       CASE WHEN close < open THEN 'red' ELSE 'green' END AS color,
       min(low) OVER chart AS price_min, max(high) OVER chart AS price_max
FROM candles
WINDOW chart AS (PARTITION BY symbol, timeframe)
