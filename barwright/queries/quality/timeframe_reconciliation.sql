WITH derived AS (
    SELECT symbol, target AS timeframe, time_bucket(to_minutes(width), b.ts) AS ts,
           first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS minute_bars
    FROM (SELECT *, unnest(['5m', '15m', '1H']) AS target, unnest([5, 15, 60]) AS width
          FROM ohlc WHERE timeframe = '1m') b
    GROUP BY 1, 2, 3
)
SELECT symbol, timeframe, ts, minute_bars,
       concat_ws(',', CASE WHEN s.open IS DISTINCT FROM d.open THEN 'open' END,
                      CASE WHEN s.high IS DISTINCT FROM d.high THEN 'high' END,
                      CASE WHEN s.low IS DISTINCT FROM d.low THEN 'low' END,
                      CASE WHEN s.close IS DISTINCT FROM d.close THEN 'close' END,
                      CASE WHEN s.volume IS DISTINCT FROM d.volume THEN 'volume' END) AS differing,
       differing = '' AS agrees
FROM ohlc s JOIN derived d USING (symbol, timeframe, ts)
