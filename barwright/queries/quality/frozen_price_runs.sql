WITH priced AS (
    SELECT *, CASE WHEN open = high AND high = low AND low = close THEN close END AS price FROM ohlc
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts)
            - row_number() OVER (PARTITION BY symbol, timeframe, price ORDER BY ts) AS island
    FROM priced
)
SELECT symbol, timeframe, min(ts) AS start_ts, max(ts) AS end_ts, price, count(*) AS bar_count,
       sum(volume)::BIGINT AS total_volume
FROM islands
WHERE price IS NOT NULL
GROUP BY symbol, timeframe, price, island
HAVING count(*) >= 5
