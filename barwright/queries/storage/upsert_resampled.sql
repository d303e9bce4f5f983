WITH derived AS (
    SELECT time_bucket(INTERVAL 3 HOUR, b.ts) AS ts, symbol, '3H' AS timeframe,
           first(open ORDER BY b.ts) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY b.ts) AS close, sum(volume)::BIGINT AS volume
    FROM ohlc b
    WHERE b.timeframe = '1H'
    GROUP BY 1, 2
)
SELECT derived.*, CASE WHEN ohlc.ts IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM derived LEFT JOIN ohlc USING (ts, symbol, timeframe)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM ohlc ANTI JOIN derived USING (ts, symbol, timeframe) WHERE timeframe = '3H'
