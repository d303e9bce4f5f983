WITH judged AS (
    SELECT DISTINCT *, open + high + low + close + volume IS NULL AS lacking,
           greatest(abs(open), abs(high), abs(low), abs(close), abs(volume)) AS largest,
           CASE WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
                WHEN timeframe NOT IN (SELECT timeframe FROM load_plan) THEN 'unknown_timeframe'
                WHEN bar_time IS NULL THEN 'no_time'
                WHEN lacking THEN 'null_value'
                WHEN NOT isfinite(largest) THEN 'not_finite'
                WHEN largest >= 1e13 THEN 'too_large' END AS reject_reason
    FROM landed_bars
)
SELECT load_id, symbol, timeframe, page, seq, bar_time AS ts,
       CASE WHEN reject_reason IS NULL THEN open::VARCHAR::DECIMAL(18,5) END AS open,
       CASE WHEN reject_reason IS NULL THEN high::VARCHAR::DECIMAL(18,5) END AS high,
       CASE WHEN reject_reason IS NULL THEN low::VARCHAR::DECIMAL(18,5) END AS low,
       CASE WHEN reject_reason IS NULL THEN close::VARCHAR::DECIMAL(18,5) END AS close,
       CASE WHEN reject_reason IS NULL THEN trunc(volume)::BIGINT END AS volume,
       reject_reason
FROM judged
