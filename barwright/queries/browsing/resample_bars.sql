SELECT symbol, target AS timeframe, time_bucket(width, b.ts, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS ts,
       first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS source_bars
FROM ohlc b
JOIN (VALUES ('1m', '30m', INTERVAL 30 MINUTE), ('1H', '5H', INTERVAL 5 HOUR), ('1D', '1W', INTERVAL 7 DAY))
     AS rollups(source, target, width) ON b.timeframe = source
GROUP BY 1, 2, 3
