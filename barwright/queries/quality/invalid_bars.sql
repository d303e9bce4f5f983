SELECT symbol, timeframe, ts, open, high, low, close, volume,
       (high - low)::DOUBLE / nullif(low, 0)::DOUBLE * 100 AS range_pct,
       high >= low AS valid_hl, high >= open AS valid_ho, high >= close AS valid_hc,
       low <= open AS valid_lo, low <= close AS valid_lc
FROM ohlc
WHERE high < low OR high < open OR high < close OR low > open OR low > close
