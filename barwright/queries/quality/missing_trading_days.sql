WITH traded AS (
    SELECT DISTINCT symbol, exchange, ts::DATE AS day
    FROM ohlc JOIN instruments USING (symbol)
    WHERE timeframe = '1D' AND exchange IS NOT NULL
), open_days AS (
    SELECT exchange, day, count(*) AS peers_trading FROM traded GROUP BY ALL HAVING count(*) >= 2
), spans AS (
    SELECT symbol, exchange, min(day) AS first_day, max(day) AS last_day FROM traded GROUP BY ALL
)
SELECT symbol, day AS missing_date, exchange, peers_trading
FROM spans JOIN open_days USING (exchange) ANTI JOIN traded USING (symbol, day)
WHERE day > first_day AND day < last_day
