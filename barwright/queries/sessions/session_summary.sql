WITH session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9 AND tp IS NOT NULL
), sessions AS (
    SELECT symbol, session_date, count(*) AS bar_count,
           first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY ts) AS close, sum(volume)::BIGINT AS volume, sum(tp * volume) / sum(volume) AS vwap,
           first(ts ORDER BY high DESC, ts) AS high_ts, first(ts ORDER BY low, ts) AS low_ts
    FROM session_bars
    GROUP BY ALL
)
SELECT *, (open - lag(close) OVER by_day)::DOUBLE / nullif(lag(close) OVER by_day, 0)::DOUBLE * 100 AS gap_pct
FROM sessions
WINDOW by_day AS (PARTITION BY symbol ORDER BY session_date)
