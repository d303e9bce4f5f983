WITH current_bars AS (
    SELECT ts, symbol, '1m' AS timeframe, open, high, low, close, volume
    FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
), measured AS (
    SELECT *, (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
    FROM current_bars
    WHERE low > 0 AND high >= low
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY range_pct DESC, ts)::INT AS move_rank,
       ts, high, low, range_pct
FROM measured
QUALIFY move_rank <= 10
