SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) AS deliveries, count(DISTINCT update_id) AS messages,
       count(DISTINCT ts) AS bar_count, max(ts) AS latest,
       count(DISTINCT update_id) FILTER (delay > 300) AS late_messages, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM bar_updates)
GROUP BY ALL
