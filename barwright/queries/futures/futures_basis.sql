WITH pairs AS (
    SELECT i.symbol, volume_symbol, b.ts, timezone('Europe/Berlin', b.ts)::DATE AS session_date,
           (f.close - b.close)::DECIMAL(19,5) AS basis
    FROM instruments i
    JOIN ohlc b ON b.symbol = i.symbol AND b.timeframe = '1m'
    JOIN ohlc f ON f.symbol = i.volume_symbol AND f.timeframe = '1m' AND f.ts = b.ts
    WHERE kind = 'index' AND basis IS NOT NULL
)
SELECT symbol, session_date, volume_symbol,
       strftime(date_trunc('quarter', session_date) + to_months(
           CASE WHEN month(session_date) % 3 = 0 AND day(session_date) > 20 THEN 5 ELSE 2 END),
           '%Y%m') AS contract_month,
       count(*) AS pair_count, avg(basis)::DOUBLE AS mean_basis, min(basis) AS min_basis, max(basis) AS max_basis,
       last(basis ORDER BY ts) AS last_basis
FROM pairs
GROUP BY ALL
