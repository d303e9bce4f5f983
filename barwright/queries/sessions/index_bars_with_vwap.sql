WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9 AND tp IS NOT NULL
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
), index_bars AS (
    SELECT symbol, volume_symbol, ts, close, timezone('Europe/Berlin', ts)::DATE AS session_date
    FROM ohlc JOIN instruments USING (symbol)
    WHERE kind = 'index' AND timeframe = '1m'
)
SELECT b.symbol, b.ts, b.close, r.ts AS vwap_ts, vwap, vwap + 2 * std AS upper_2, vwap - 2 * std AS lower_2
FROM index_bars b
ASOF LEFT JOIN running r ON b.volume_symbol = r.symbol AND b.session_date = r.session_date AND b.ts >= r.ts
