WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS n,
           count(*) OVER (PARTITION BY symbol, timeframe) AS total
    FROM ohlc
    WHERE ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 730 DAY
)
SELECT symbol, timeframe, 'first' AS side, n::INT AS row_no, ts, open, high, low, close, volume
FROM numbered WHERE n <= 5
UNION ALL
SELECT symbol, timeframe, 'last', (n - greatest(total - 5, 0))::INT, ts, open, high, low, close, volume
FROM numbered WHERE n > total - 5
