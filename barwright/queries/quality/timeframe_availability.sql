SELECT i.symbol, p.timeframe, p.bar_size, count(ts) AS bar_count, if(count(ts) > 0, 'OK', 'FAILED') AS status
FROM instruments i
JOIN load_plan p ON i.kind = 'index'
LEFT JOIN ohlc b ON b.symbol = i.symbol AND b.timeframe = p.timeframe
                AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - to_days(p.probe_days)
GROUP BY ALL
