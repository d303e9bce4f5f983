SELECT ts, symbol, timeframe, close, kind, root, exchange, currency, trading_class,
       CASE WHEN kind = 'future' THEN strftime(date_trunc('quarter', ts::DATE) + to_months(
           CASE WHEN month(ts::DATE) % 3 = 0 AND day(ts::DATE) > 20 THEN 5 ELSE 2 END), '%Y%m') END AS contract_month
FROM ohlc JOIN instruments USING (symbol)
WHERE kind IN ('index', 'future')
