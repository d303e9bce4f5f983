WITH measured AS (
    SELECT ts, symbol, (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
    FROM ohlc
    WHERE timeframe = '1D' AND low > 0 AND high >= low
)
SELECT ts, row_number() OVER (PARTITION BY ts ORDER BY range_pct DESC, symbol)::INT AS move_rank, symbol, range_pct,
       count(*) OVER (PARTITION BY ts) AS symbol_count, avg(range_pct) OVER (PARTITION BY ts) AS mean_range_pct
FROM measured
QUALIFY move_rank <= 5
