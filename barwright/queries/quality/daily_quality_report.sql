WITH daily AS (
    SELECT *, (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct
    FROM ohlc
    WHERE timeframe = '1D' AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 730 DAY
)
SELECT symbol, count(*) AS bar_count, min(ts) AS earliest, max(ts) AS latest,
       count(*) - count(open) AS null_open,
       count(*) - count(high) AS null_high,
       count(*) - count(low) AS null_low,
       count(*) - count(close) AS null_close,
       count(*) - count(volume) AS null_volume,
       count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close) AS invalid_count,
       max(range_pct) AS max_range_pct,
       first(ts ORDER BY range_pct DESC, ts) FILTER (range_pct IS NOT NULL) AS max_range_ts
FROM daily
GROUP BY symbol
