WITH storable AS (
    FROM landed_bars
    WHERE bar_time IS NOT NULL
      AND abs(open) < 1e13 AND abs(high) < 1e13 AND abs(low) < 1e13 AND abs(close) < 1e13 AND abs(volume) < 1e13
)
SELECT r.request_id, r.symbol, r.timeframe, count(bar_time) > 0 AS stored, count(DISTINCT bar_time) AS bar_count,
       min(bar_time) AS earliest, max(bar_time) AS latest
FROM fetch_requests r
JOIN load_plan p USING (timeframe)
LEFT JOIN storable b
  ON b.load_id = r.load_id AND b.symbol = r.symbol AND b.timeframe = r.timeframe AND b.page = r.page
 AND b.bar_time > r.requested_at - to_hours(p.page_days * 24) AND r.status IS DISTINCT FROM 'error'
WHERE r.page = 0 AND p.n_pages = 1
GROUP BY ALL
