WITH wanted AS (
    SELECT b.*, dense_rank() OVER (PARTITION BY load_id, symbol, timeframe ORDER BY page) - 1 AS pages_before
    FROM landed_bars b JOIN instruments USING (symbol)
    WHERE kind = 'future' AND timeframe = '1m' AND contract_month = '202506'
      AND page >= 0 AND page < 3
), fetched AS (
    SELECT bar_time AS ts, symbol, timeframe,
           open::VARCHAR::DECIMAL(18,5) AS open, high::VARCHAR::DECIMAL(18,5) AS high,
           low::VARCHAR::DECIMAL(18,5) AS low, close::VARCHAR::DECIMAL(18,5) AS close,
           trunc(volume)::BIGINT AS volume
    FROM wanted ANTI JOIN (FROM fetch_requests WHERE status = 'error') USING (load_id, symbol, timeframe)
    WHERE page = pages_before AND bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, bar_time ORDER BY load_id DESC, page DESC, seq DESC) = 1
), loaded AS (
    FROM fetched UNION ALL BY NAME FROM ohlc ANTI JOIN fetched USING (ts, symbol, timeframe)
)
FROM loaded WHERE timeframe = '1m' AND symbol IN (SELECT symbol FROM instruments WHERE kind = 'future')
