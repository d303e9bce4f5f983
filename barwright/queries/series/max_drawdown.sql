WITH closes AS (
    SELECT symbol, timeframe, ts, close, max(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS peak
    FROM ohlc
    WHERE close > 0
), deepest AS (
    SELECT symbol, timeframe, ts AS trough, peak, (peak - close)::DOUBLE / peak::DOUBLE * 100 AS drawdown_pct
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY drawdown_pct DESC, ts) = 1
)
SELECT symbol, timeframe, drawdown_pct,
       min(ts) FILTER (drawdown_pct > 0 AND close = d.peak) AS peak_ts,
       min(trough) FILTER (drawdown_pct > 0) AS trough_ts,
       min(ts) FILTER (drawdown_pct > 0 AND close >= d.peak AND ts > trough) AS recovery_ts
FROM deepest d JOIN closes USING (symbol, timeframe)
GROUP BY ALL
