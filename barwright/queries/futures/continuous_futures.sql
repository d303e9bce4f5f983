WITH closes AS (
    SELECT symbol, contract_month, bar_time AS ts, close::VARCHAR::DECIMAL(18,5) AS close
    FROM landed_bars
    WHERE timeframe = '1m' AND contract_month IS NOT NULL AND bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
    QUALIFY row_number() OVER (PARTITION BY symbol, contract_month, bar_time
                               ORDER BY load_id DESC, page DESC, seq DESC) = 1
), months AS (
    SELECT *, lead(contract_month) OVER (PARTITION BY symbol ORDER BY contract_month) AS next_month
    FROM (SELECT DISTINCT symbol, contract_month FROM closes)
), gaps AS (
    SELECT symbol, a.contract_month, b.contract_month AS next_month, last(b.close - a.close ORDER BY ts) AS gap
    FROM closes a JOIN closes b USING (symbol, ts)
    GROUP BY ALL
), adjustments AS (
    SELECT symbol, contract_month,
           sum(coalesce(gap, 0)) OVER (PARTITION BY symbol ORDER BY contract_month DESC) AS adjustment
    FROM months LEFT JOIN gaps USING (symbol, contract_month, next_month)
)
SELECT symbol, ts, contract_month, close, (close + adjustment)::DECIMAL(28,5) AS adjusted_close
FROM closes JOIN adjustments USING (symbol, contract_month)
WHERE contract_month = strftime(date_trunc('quarter', ts::DATE) + to_months(
    CASE WHEN month(ts::DATE) % 3 = 0 AND day(ts::DATE) > 20 THEN 5 ELSE 2 END), '%Y%m')
