WITH bars AS (
    SELECT symbol, timeframe, ts, high, low, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS n,
           count(*) OVER around AS neighbours, min(low) OVER around AS lowest, max(high) OVER around AS highest
    FROM ohlc
    WHERE timeframe IN ('1H', '1D') AND low > 0 AND high >= low
    WINDOW around AS (PARTITION BY symbol, timeframe ORDER BY ts
                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
), turns AS (
    SELECT symbol, timeframe, 'W' AS pattern, n, ts, low AS price FROM bars WHERE neighbours = 6 AND low < lowest
    UNION ALL
    SELECT symbol, timeframe, 'M', n, ts, high FROM bars WHERE neighbours = 6 AND high > highest
), pairs AS (
    SELECT symbol, timeframe, pattern, ts AS first_ts, lead(ts) OVER in_turn AS second_ts, price AS first_price,
           lead(price) OVER in_turn AS second_price, (lead(n) OVER in_turn - n)::INT AS bars_apart
    FROM turns
    WINDOW in_turn AS (PARTITION BY symbol, timeframe, pattern ORDER BY ts)
    QUALIFY bars_apart BETWEEN 5 AND 30 AND abs(second_price - first_price)::DECIMAL(38,5) * 200 <= first_price
)
SELECT pairs.*, CASE pattern WHEN 'W' THEN max(high) ELSE min(low) END AS neckline
FROM pairs JOIN bars USING (symbol, timeframe)
WHERE ts > first_ts AND ts < second_ts
GROUP BY symbol, timeframe, pattern, first_ts, second_ts, first_price, second_price, bars_apart
