WITH closes AS (
    SELECT symbol, contract_month, bar_time AS ts, close::VARCHAR::DECIMAL(18,5) AS close
    FROM landed_bars
    WHERE timeframe = '1m' AND contract_month IS NOT NULL AND bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
    QUALIFY row_number() OVER (PARTITION BY symbol, contract_month, bar_time
                               ORDER BY load_id DESC, page DESC, seq DESC) = 1
)
SELECT symbol, a.contract_month AS old_month, b.contract_month AS new_month, count(*) AS shared_bars,
       min(ts) AS earliest, max(ts) AS latest, avg(b.close - a.close)::DOUBLE AS mean_shift,
       max(abs(b.close - a.close))::DECIMAL(19,5) AS max_abs_shift
FROM closes a JOIN closes b USING (symbol, ts)
WHERE a.contract_month < b.contract_month
GROUP BY ALL
