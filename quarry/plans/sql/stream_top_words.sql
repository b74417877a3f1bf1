-- The ten most frequent words of each 10-second batch, ties filled in word order.
WITH t AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks,
         received_at - to_microseconds(epoch_us(received_at) % 10000000) AS batch_start
  FROM word_stream
), c AS (SELECT batch_start, w AS word, count(*) AS count FROM t, unnest(t.toks) AS u(w) GROUP BY batch_start, w)
SELECT batch_start, word, count FROM c QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) <= 10
