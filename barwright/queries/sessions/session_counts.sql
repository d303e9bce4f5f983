WITH minutes AS (
    SELECT symbol, CASE WHEN volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9
                        THEN timezone('Europe/Berlin', ts)::DATE END AS session_date
    FROM ohlc
    WHERE timeframe = '1m'
)
SELECT symbol, count(*) AS minute_bars, count(session_date) AS session_bars, count(DISTINCT session_date) AS sessions
FROM minutes
GROUP BY symbol
