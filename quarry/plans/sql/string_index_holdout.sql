-- Time-band index fitted on the hash-split training lines, applied to the test lines.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), e AS (SELECT line_id, f FROM s WHERE len(f) >= 8), h AS (SELECT *, CAST(('0x' || substr(md5('13:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 AS train FROM e), tb_v AS (SELECT f[5] AS value, count(*) AS rows FROM h WHERE train GROUP BY 1),
tb_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM tb_v),
tb_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM tb_v)
SELECT h.line_id, h.f[5] AS value, coalesce(tb_i.idx, (SELECT n FROM tb_n)) AS "index"
FROM h LEFT JOIN tb_i ON h.f[5] = tb_i.value WHERE NOT h.train
