-- The ten fastest rising words of each 10 seconds of sending time, each line counted once.
WITH firsts AS (
  SELECT line_id, arg_min(value, received_at) AS value, arg_min(coalesce(sent_at, received_at), received_at) AS sent
  FROM word_stream GROUP BY line_id
), t AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks,
         sent - to_microseconds(epoch_us(sent) % 10000000) AS batch_start
  FROM firsts
), c AS (
  SELECT batch_start, w AS word, count(*) AS count FROM t, unnest(t.toks) AS u(w) GROUP BY batch_start, w
), r AS (
  SELECT c.*, c.count - coalesce(p.count, 0) AS rise
  FROM c LEFT JOIN c p ON p.word = c.word AND p.batch_start = c.batch_start - INTERVAL 10 SECONDS
)
SELECT batch_start, word, count, rise FROM r WHERE rise > 0
QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY rise DESC, encode(word)) <= 10
