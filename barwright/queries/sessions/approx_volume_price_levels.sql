WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9 AND tp IS NOT NULL
), shares AS (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, session_date ORDER BY tp)
            / sum(volume) OVER (PARTITION BY symbol, session_date) AS reached
    FROM session_bars
)
SELECT symbol, session_date, sum(volume)::BIGINT AS total_volume, min(tp) FILTER (reached >= 0.15) AS value_low,
       min(tp) FILTER (reached >= 0.5) AS value_mid, min(tp) FILTER (reached >= 0.85) AS value_high
FROM shares
GROUP BY ALL
