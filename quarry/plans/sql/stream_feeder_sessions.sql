-- Each source's sessions, parted by more than 60 seconds without a line.
WITH firsts AS (
  SELECT line_id, arg_min(source, received_at) AS source, arg_min(coalesce(sent_at, received_at), received_at) AS sent
  FROM word_stream GROUP BY line_id
), gaps AS (
  SELECT *, epoch_us(sent) - epoch_us(lag(sent) OVER w) AS gap FROM firsts WINDOW w AS (PARTITION BY source ORDER BY sent, line_id)
), numbered AS (
  SELECT *, sum(CASE WHEN gap > 60000000 THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY sent, line_id) AS session FROM gaps
)
SELECT source, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS lines, max(CASE WHEN gap > 60000000 THEN gap END) / 1e6 AS silence
FROM numbered GROUP BY source, session
