WITH current_bars AS (
    SELECT ts, symbol, '1m' AS timeframe, open, high, low, close, volume
    FROM bar_updates
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY update_id DESC) = 1
), changed AS (
    FROM current_bars EXCEPT SELECT ts, symbol, timeframe, open, high, low, close, volume FROM ohlc
)
SELECT changed.*, CASE WHEN ohlc.ts IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed LEFT JOIN ohlc USING (ts, symbol, timeframe)
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM ohlc ANTI JOIN changed USING (ts, symbol, timeframe)
