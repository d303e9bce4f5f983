SELECT DISTINCT update_id, symbol, ts, received_at,
       concat_ws(',', CASE WHEN high < low THEN 'high_below_low' END,
                      CASE WHEN high < open THEN 'high_below_open' END,
                      CASE WHEN high < close THEN 'high_below_close' END,
                      CASE WHEN low > open THEN 'low_above_open' END,
                      CASE WHEN low > close THEN 'low_above_close' END,
                      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                           THEN 'null_value' END) AS problems
FROM bar_updates
WHERE problems <> ''
