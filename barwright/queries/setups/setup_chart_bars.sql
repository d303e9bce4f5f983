SELECT label_id, row_number() OVER (PARTITION BY label_id ORDER BY ts)::INT AS bar_no,
       symbol, timeframe, ts, open, high, low, close, volume,
       min(low) OVER (PARTITION BY label_id) AS price_min, max(high) OVER (PARTITION BY label_id) AS price_max
FROM setup_labels JOIN ohlc USING (symbol, timeframe)
WHERE ts BETWEEN start_ts AND end_ts
