SELECT count(*) AS bar_count,
       count(*) - count(ts) AS null_ts,
       count(*) - count(symbol) AS null_symbol,
       count(*) - count(timeframe) AS null_timeframe,
       count(*) - count(open) AS null_open,
       count(*) - count(high) AS null_high,
       count(*) - count(low) AS null_low,
       count(*) - count(close) AS null_close,
       count(*) - count(volume) AS null_volume
FROM ohlc
