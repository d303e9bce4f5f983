WITH closes AS (
    SELECT symbol, timeframe, ts, close, row_number() OVER series AS n,
           coalesce(close::DECIMAL(28,5) - lag(close) OVER series, 0) AS change
    FROM ohlc WHERE close > 0
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY ts)
), positions AS (
    SELECT *, CASE WHEN n < slow THEN 0 ELSE sign(
               sum(close) OVER (rule ROWS BETWEEN fast - 1 PRECEDING AND CURRENT ROW) * slow
               - sum(close) OVER (rule ROWS BETWEEN slow - 1 PRECEDING AND CURRENT ROW) * fast) END AS position
    FROM closes, (VALUES (5), (10), (20)) f(fast), (VALUES (30), (50), (100)) s(slow)
    WINDOW rule AS (PARTITION BY symbol, timeframe, fast, slow ORDER BY ts)
), months AS (
    SELECT symbol, timeframe, date_trunc('month', ts)::DATE AS month_start, fast, slow,
           sum(held * change) AS profit, count(*) FILTER (held <> position) AS trades, sum(change) AS hold_profit
    FROM (SELECT *, lag(position, 1, 0) OVER (PARTITION BY symbol, timeframe, fast, slow ORDER BY ts) AS held
          FROM positions)
    GROUP BY ALL
), trained AS (
    SELECT *, sum(profit) OVER (PARTITION BY symbol, timeframe, fast, slow ORDER BY month_start
                                RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS training
    FROM months
)
SELECT symbol, timeframe, month_start, fast, slow, training::DECIMAL(28,5) AS training_profit,
       profit::DECIMAL(28,5) AS profit, trades, hold_profit::DECIMAL(28,5) AS hold_profit
FROM trained WHERE training IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, month_start ORDER BY training DESC, fast, slow) = 1
