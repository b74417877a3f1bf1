-- Time-band index and one-hot vector (unseen bucket dropped) of every encodable line.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), e AS (SELECT line_id, f FROM s WHERE len(f) >= 8), tb_v AS (SELECT f[5] AS value, count(*) AS rows FROM e  GROUP BY 1),
tb_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM tb_v),
tb_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM tb_v)
SELECT e.line_id, coalesce(tb_i.idx, tb_n.n) AS "index",
  list_transform(range(CAST(tb_n.n AS BIGINT)), lambda j: CASE WHEN j = tb_i.idx THEN 1.0 ELSE 0.0 END) AS vector
FROM e LEFT JOIN tb_i ON e.f[5] = tb_i.value CROSS JOIN tb_n
