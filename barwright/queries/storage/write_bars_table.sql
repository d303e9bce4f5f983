SELECT timeframe, date_trunc('month', ts)::DATE AS month_start, count(*) AS bar_count,
       count(DISTINCT symbol) AS symbol_count, min(ts) AS earliest, max(ts) AS latest,
       sum(close)::DECIMAL(28,5) AS sum_close, sum(volume)::BIGINT AS sum_volume
FROM ohlc
GROUP BY ALL
