WITH steps AS (
    SELECT symbol, timeframe, ts AS gap_after, lead(ts) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS gap_before,
           timezone('Europe/Berlin', ts)::DATE AS session_date, width
    FROM ohlc
    JOIN (VALUES ('1m', 60), ('5m', 300), ('15m', 900), ('1H', 3600)) widths(timeframe, width) USING (timeframe)
)
SELECT * EXCLUDE (width), (epoch_us(gap_before) - epoch_us(gap_after)) // 1000000 // width - 1 AS missing_bars
FROM steps
WHERE timezone('Europe/Berlin', gap_before)::DATE = session_date AND missing_bars >= 1
