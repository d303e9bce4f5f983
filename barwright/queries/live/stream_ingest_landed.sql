WITH deliveries AS (
    SELECT DISTINCT symbol, timeframe, bar_time AS ts, load_id, page, seq, landed_at,
           open::VARCHAR::DECIMAL(18,5) AS open, high::VARCHAR::DECIMAL(18,5) AS high,
           low::VARCHAR::DECIMAL(18,5) AS low, close::VARCHAR::DECIMAL(18,5) AS close,
           trunc(volume)::BIGINT AS volume
    FROM landed_bars
    WHERE bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
)
SELECT ts, symbol, timeframe, open, high, low, close, volume
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY load_id DESC, page DESC, seq DESC) = 1
