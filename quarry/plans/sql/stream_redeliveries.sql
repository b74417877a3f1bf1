-- Received lines delivered or stored more than once.
SELECT line_id, count(DISTINCT received_at) AS deliveries, count(*) AS rows, (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS delay_seconds FROM word_stream GROUP BY line_id HAVING count(*) > 1
