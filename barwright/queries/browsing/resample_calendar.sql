SELECT symbol, unit, date_trunc(unit, b.ts) AS ts,
       first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS source_bars
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS unit FROM ohlc WHERE timeframe = '1D') b
GROUP BY 1, 2, 3
