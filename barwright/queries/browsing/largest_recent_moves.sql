WITH measured AS (
    SELECT *, (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
    FROM ohlc
    WHERE timeframe = '1D' AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 730 DAY
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY range_pct DESC NULLS LAST, ts)::INT AS move_rank,
       ts, open, high, low, close, range_pct
FROM measured
QUALIFY move_rank <= 10
