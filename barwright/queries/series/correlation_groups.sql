WITH RECURSIVE returns AS (
    SELECT symbol, exchange, ts,
           (close - lag(close) OVER series)::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE * 100 AS r
    FROM ohlc JOIN instruments USING (symbol)
    WHERE kind = 'index' AND timeframe = '1D' AND close > 0
      AND ts > TIMESTAMPTZ '2025-04-02 00:00:00+00' - INTERVAL 730 DAY
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY r IS NOT NULL
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.exchange, count(*) AS shared_days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN regr_slope(b.r, a.r) END AS beta
    FROM returns a JOIN returns b ON a.exchange = b.exchange AND a.ts = b.ts AND a.symbol < b.symbol
    GROUP BY 1, 2, 3
    HAVING count(*) >= 60
), links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM pairs
    WHERE correlation >= 0.8
), reach(symbol, other) AS (
    SELECT symbol, symbol FROM instruments WHERE kind = 'index'
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON reach.other = links.symbol
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size, count(links.other) AS links
FROM reach LEFT JOIN links USING (symbol, other)
GROUP BY symbol
