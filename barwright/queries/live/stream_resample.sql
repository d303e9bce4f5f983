WITH current_bars AS (
    SELECT ts, symbol, '1m' AS timeframe, open, high, low, close, volume
    FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
)
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, b.ts) AS ts,
       first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS source_bars
FROM current_bars b
GROUP BY 1, 2
