SELECT symbol, timeframe, min(low) AS price_min, max(high) AS price_max
FROM ohlc
GROUP BY ALL
