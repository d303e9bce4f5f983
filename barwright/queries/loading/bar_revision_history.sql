WITH deliveries AS (
    SELECT DISTINCT symbol, timeframe, bar_time AS ts, load_id, page, seq, landed_at,
           open::VARCHAR::DECIMAL(18,5) AS open, high::VARCHAR::DECIMAL(18,5) AS high,
           low::VARCHAR::DECIMAL(18,5) AS low, close::VARCHAR::DECIMAL(18,5) AS close,
           trunc(volume)::BIGINT AS volume
    FROM landed_bars
    WHERE bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
), marked AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
              OVER (PARTITION BY symbol, timeframe, ts ORDER BY load_id, page, seq) AS changes
    FROM deliveries
), numbered AS (
    SELECT *, count_if(changes) OVER (PARTITION BY symbol, timeframe, ts ORDER BY load_id, page, seq)::INT AS version_no
    FROM marked
), versions AS (
    SELECT symbol, timeframe, ts, version_no, open, high, low, close, volume,
           count(*) AS deliveries, min(load_id) AS from_load_id
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(from_load_id) OVER (PARTITION BY symbol, timeframe, ts ORDER BY version_no) AS to_load_id
FROM versions
