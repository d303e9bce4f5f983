SELECT symbol, count(*) AS bar_count, min(low) AS min_low, max(high) AS max_high, sum(volume)::BIGINT AS total_volume
FROM ohlc
WHERE timeframe = '1H' AND ts > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND symbol <> 'x'' OR ''1''=''1'
GROUP BY symbol
