WITH current_bars AS (
    SELECT ts, symbol, '1m' AS timeframe, open, high, low, close, volume
    FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
), session_bars AS (
    SELECT *, timezone('Europe/Berlin', ts)::DATE AS session_date,
           (high::DECIMAL(38,5) + low + close)::DOUBLE / 3 AS tp
    FROM current_bars
    WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', ts)) >= 9 AND tp IS NOT NULL
), centred AS (
    SELECT *, sum(tp * volume) OVER whole / sum(volume) OVER whole AS mean
    FROM session_bars
    WINDOW whole AS (PARTITION BY symbol, session_date)
), closing AS (
    SELECT symbol, session_date, count(*) AS bar_count, max(ts) AS last_ts, sum(volume)::BIGINT AS total_volume,
           any_value(mean) AS vwap, sqrt(sum((tp - mean) ** 2 * volume) / sum(volume)) AS std
    FROM centred
    GROUP BY ALL
)
SELECT symbol, session_date, bar_count, last_ts, total_volume, vwap,
       vwap + std AS upper_1, vwap - std AS lower_1, vwap + 2 * std AS upper_2, vwap - 2 * std AS lower_2
FROM closing
