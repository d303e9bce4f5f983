WITH deliveries AS (
    SELECT * FROM (
        SELECT bar_time AS ts, symbol, timeframe, load_id, page, seq, try_cast(trunc(volume) AS BIGINT) AS volume,
               try_cast(COLUMNS('^(open|high|low|close)$')::VARCHAR AS DECIMAL(18,5))
        FROM landed_bars
        WHERE abs(COLUMNS('^(open|high|low|close|volume)$')) < 1e13
    )
    WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
      AND symbol IN (SELECT symbol FROM instruments WHERE kind = 'index')
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY load_id DESC, page DESC, seq DESC) = 1
), sound AS (
    SELECT *, 'sound' AS outcome FROM ohlc
    WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume IS NOT NULL
), usable AS (
    FROM sound
    UNION ALL BY NAME
    SELECT * EXCLUDE (load_id, page, seq), 'landed' AS outcome
    FROM deliveries SEMI JOIN ohlc USING (symbol, timeframe, ts) ANTI JOIN sound USING (symbol, timeframe, ts)
), mended AS (
    FROM usable
    UNION ALL BY NAME
    SELECT b.ts, b.symbol, b.timeframe, first(m.open ORDER BY m.ts) AS open, max(m.high) AS high, min(m.low) AS low,
           last(m.close ORDER BY m.ts) AS close, sum(m.volume)::BIGINT AS volume, 'minutes' AS outcome
    FROM (FROM ohlc ANTI JOIN usable USING (symbol, timeframe, ts)) b
    JOIN (VALUES ('5m', 5), ('15m', 15), ('1H', 60)) lengths(label, n) ON label = b.timeframe
    JOIN usable m ON m.symbol = b.symbol AND m.timeframe = '1m' AND m.ts >= b.ts AND m.ts < b.ts + to_minutes(n)
                 AND (epoch_us(m.ts) - epoch_us(b.ts)) % 60000000 = 0
    GROUP BY b.ts, b.symbol, b.timeframe, n HAVING count(*) = n
)
FROM mended
UNION ALL BY NAME
SELECT *, 'unrepaired' AS outcome FROM ohlc ANTI JOIN mended USING (symbol, timeframe, ts)
