WITH hourly AS (
    SELECT symbol, timeframe, ts, close, (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
    FROM ohlc
    WHERE timeframe = '1H'
), latest AS (
    FROM hourly
    WHERE ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 5
), sections AS (
    SELECT symbol, 'coverage' AS section, row_number() OVER (PARTITION BY symbol ORDER BY timeframe) AS row_no,
           timeframe, max(ts) AS ts, min(ts) AS earliest, count(*) AS bar_count
    FROM ohlc GROUP BY symbol, timeframe
    UNION ALL BY NAME
    SELECT *, 'recent' AS section, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS row_no FROM latest
    UNION ALL BY NAME
    SELECT *, 'move' AS section,
           row_number() OVER (PARTITION BY symbol ORDER BY range_pct DESC NULLS LAST, ts) AS row_no
    FROM hourly QUALIFY row_no <= 5
)
SELECT symbol, section, row_no::INT AS row_no, timeframe, ts, earliest, bar_count, close, range_pct
FROM sections
