WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9
), offsets AS (
    SELECT *, tp - first(tp IGNORE NULLS) OVER (PARTITION BY symbol, session_date ORDER BY ts) AS d
    FROM session_bars
), moments AS (
    SELECT *, sum(d * volume) OVER so_far / sum(volume) FILTER (d IS NOT NULL) OVER so_far AS m1,
           sum(d * d * volume) OVER so_far / sum(volume) FILTER (d IS NOT NULL) OVER so_far AS m2
    FROM offsets
    WINDOW so_far AS (PARTITION BY symbol, session_date ORDER BY ts)
), running AS (
    SELECT *, tp - d + m1 AS vwap, CASE WHEN tp IS NOT NULL THEN sqrt(greatest(m2 - m1 * m1, 0)) END AS std
    FROM moments
)
SELECT ts, i.symbol, session_date,
       round(vwap, 5) AS vwap,
       round(vwap + std, 5) AS upper_1,
       round(vwap - std, 5) AS lower_1,
       round(vwap + 2 * std, 5) AS upper_2,
       round(vwap - 2 * std, 5) AS lower_2
FROM running JOIN instruments i ON running.symbol = i.volume_symbol AND i.kind = 'index'
