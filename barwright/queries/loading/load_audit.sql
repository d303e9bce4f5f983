WITH logged AS (
    SELECT load_id, symbol, timeframe, count(*) AS requests,
           bool_or(status = 'error') AS failed, bool_or(status IS NULL) AS interrupted
    FROM fetch_requests
    GROUP BY ALL
), landed AS (
    SELECT load_id, symbol, timeframe, count(*) AS n, count(*) - count(DISTINCT (page, seq)) AS repeats,
           count(DISTINCT bar_time) AS bars, list(DISTINCT page) AS pages
    FROM landed_bars
    GROUP BY ALL
)
SELECT load_id, symbol, timeframe, coalesce(requests, 0) AS requests, coalesce(n, 0) AS landed_rows,
       coalesce(repeats, 0) AS repeated_rows, coalesce(bars, 0) AS distinct_bars,
       coalesce(list_min([p FOR p IN range(len(pages) + 1) IF p NOT IN pages]), 0)::INT AS first_empty_page,
       CASE WHEN failed THEN 'failed' WHEN interrupted THEN 'interrupted' WHEN n IS NULL THEN 'empty'
            WHEN list_max(pages) > first_empty_page THEN 'gap' ELSE 'ok' END AS outcome
FROM logged FULL JOIN landed USING (load_id, symbol, timeframe)
