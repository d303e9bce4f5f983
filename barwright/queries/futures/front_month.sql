SELECT symbol,
       strftime(date_trunc('quarter', ts::DATE) + to_months(
           CASE WHEN month(ts::DATE) % 3 = 0 AND day(ts::DATE) > 20 THEN 5 ELSE 2 END), '%Y%m') AS contract_month,
       min(ts) AS earliest, max(ts) AS latest, count(*) AS bar_count
FROM ohlc JOIN instruments USING (symbol)
WHERE kind = 'future' AND timeframe = '1m'
GROUP BY ALL
