WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9
)
SELECT symbol, ts, session_date, hour(timezone('Europe/Berlin', ts))::INT AS local_hour, tp,
       CASE WHEN tp IS NOT NULL THEN sum(volume) FILTER (tp IS NOT NULL) OVER so_far END::BIGINT AS cum_vol,
       CASE WHEN tp IS NOT NULL THEN sum(tp * volume) OVER so_far END AS cum_tp_vol,
       CASE WHEN tp IS NOT NULL THEN sum(tp * tp * volume) OVER so_far END AS cum_tp2_vol
FROM session_bars
WINDOW so_far AS (PARTITION BY symbol, session_date ORDER BY ts)
