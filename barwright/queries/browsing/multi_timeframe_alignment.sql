WITH hourly AS (
    SELECT symbol, ts, close, ts + INTERVAL 1 HOUR AS ends FROM ohlc WHERE timeframe = '1H'
), three_hourly AS (
    SELECT symbol, time_bucket(INTERVAL 3 HOUR, ts) AS h3_ts, last(close ORDER BY ts) AS h3_close
    FROM hourly
    GROUP BY ALL
), daily AS (
    SELECT symbol, ts AS d1_ts, high AS d1_high, low AS d1_low, close AS d1_close FROM ohlc WHERE timeframe = '1D'
)
SELECT h.symbol, ts, close, h3_ts, h3_close, d1_ts, d1_high, d1_low, d1_close
FROM hourly h
ASOF LEFT JOIN three_hourly t ON h.symbol = t.symbol AND h.ends >= h3_ts + INTERVAL 3 HOUR
ASOF LEFT JOIN daily d ON h.symbol = d.symbol AND h.ends >= d1_ts + INTERVAL 24 HOUR
