SELECT symbol, timeframe, min(ts) AS earliest, max(ts) AS latest, count(*) AS bar_count
FROM ohlc
GROUP BY ALL
ORDER BY symbol, timeframe
