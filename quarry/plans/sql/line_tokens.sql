-- One row per token of every received line.
WITH t AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks,
         received_at - to_microseconds(epoch_us(received_at) % 10000000) AS batch_start
  FROM word_stream
)
SELECT line_id, received_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
