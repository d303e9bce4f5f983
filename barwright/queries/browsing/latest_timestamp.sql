SELECT symbol, timeframe, max(ts) AS latest
FROM ohlc
GROUP BY ALL
