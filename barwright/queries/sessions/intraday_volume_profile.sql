WITH session_bars AS (
    SELECT symbol, volume, timezone('Europe/Berlin', ts) AS clock
    FROM ohlc
    WHERE timeframe = '1m' AND volume > 0 AND hour(clock) >= 9
), shares AS (
    SELECT *, strftime(time_bucket(INTERVAL 30 MINUTE, clock), '%H:%M') AS slot,
           volume / sum(volume) OVER (PARTITION BY symbol, clock::DATE)
                  / count(DISTINCT clock::DATE) OVER (PARTITION BY symbol) AS share
    FROM session_bars
)
SELECT symbol, slot, sum(volume)::BIGINT AS total_volume, count(DISTINCT clock::DATE) AS active_sessions,
       sum(share) AS mean_share, sum(sum(share)) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share
FROM shares
GROUP BY symbol, slot
