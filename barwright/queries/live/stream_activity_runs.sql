WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) > 600e6, true) AS resumes
    FROM (SELECT DISTINCT symbol, ts FROM bar_updates)
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count
FROM (SELECT *, count_if(resumes) OVER (PARTITION BY symbol ORDER BY ts) AS run FROM marked)
GROUP BY symbol, run
