WITH entries AS (
    SELECT symbol, timeframe, ts, close, count(close) OVER ahead AS bars_after,
           last(close) OVER ahead AS last_close, max(close) OVER ahead AS highest, min(close) OVER ahead AS lowest
    FROM ohlc
    WHERE close > 0
    WINDOW ahead AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING)
)
SELECT label_id, upper(trim(label, ' ')) AS pattern, ts AS entry_ts, close AS entry_close,
       coalesce(bars_after, 0)::INT AS bars_after,
       (last_close - close)::DOUBLE / close::DOUBLE * 100 AS return_pct,
       (highest - close)::DOUBLE / close::DOUBLE * 100 AS max_up_pct,
       (lowest - close)::DOUBLE / close::DOUBLE * 100 AS max_down_pct
FROM setup_labels l
ASOF LEFT JOIN entries e ON l.symbol = e.symbol AND l.timeframe = e.timeframe AND l.end_ts >= e.ts
WHERE pattern IN ('W', 'M')
