WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9
)
SELECT symbol, ts, session_date, volume, tp, tp * volume AS tp_vol, tp * tp * volume AS tp2_vol
FROM session_bars
