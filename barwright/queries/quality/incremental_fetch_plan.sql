WITH expected AS (
    SELECT i.symbol, p.timeframe, page_days, n_pages, max(ts) AS latest
    FROM instruments i
    JOIN load_plan p ON i.kind = 'index' OR i.kind = 'future' AND p.timeframe = '1m'
    LEFT JOIN ohlc b ON b.symbol = i.symbol AND b.timeframe = p.timeframe
    GROUP BY ALL
), reached AS (
    SELECT *, list_min([n FOR n IN range(n_pages + 1)
                        IF TIMESTAMPTZ '2025-04-02 00:00:00+00' - to_days((n * page_days)::INT) <= latest]) AS pages
    FROM expected
)
SELECT symbol, timeframe, latest, coalesce(pages, n_pages)::INT AS pages_needed, pages IS NULL AS full_reload
FROM reached
