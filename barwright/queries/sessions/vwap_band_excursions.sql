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
), sided AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, session_date ORDER BY ts) AS n,
           CASE WHEN n = 1 THEN NULL WHEN close > vwap + 2 * std + 0.001 THEN 'above'
                WHEN close < vwap - 2 * std - 0.001 THEN 'below' END AS side
    FROM running
), spells AS (
    SELECT symbol, session_date, side, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count,
           CASE side WHEN 'above' THEN max(close) ELSE min(close) END AS extreme_close
    FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol, session_date, side ORDER BY ts) AS spell FROM sided)
    WHERE side IS NOT NULL
    GROUP BY symbol, session_date, side, spell
)
SELECT symbol, start_ts, side, end_ts, bar_count, extreme_close,
       min(ts) FILTER (ts > end_ts AND if(side = 'above', close <= vwap + 0.001, close >= vwap - 0.001)) AS reverted_ts
FROM spells JOIN running USING (symbol, session_date)
GROUP BY ALL
