-- Lines, tokens and distinct words per 10-second batch.
WITH t AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks,
         received_at - to_microseconds(epoch_us(received_at) % 10000000) AS batch_start
  FROM word_stream
), d AS (SELECT batch_start, count(DISTINCT w) AS distinct_words FROM t, unnest(t.toks) AS u(w) GROUP BY batch_start)
SELECT batch_start, count(*) AS lines, CAST(sum(len(toks)) AS BIGINT) AS tokens, coalesce(max(d.distinct_words), 0) AS distinct_words
FROM t LEFT JOIN d USING (batch_start) GROUP BY batch_start
