SELECT symbol, timeframe, count(*) AS bar_count, min(ts) AS earliest, max(ts) AS latest,
       min(low) AS price_min, max(high) AS price_max
FROM ohlc
WHERE ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 60 DAY
GROUP BY ALL
