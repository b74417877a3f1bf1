-- Time-band index fitted on all encodable lines, with each value's rows and the unseen bucket.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), e AS (SELECT line_id, f FROM s WHERE len(f) >= 8), tb_v AS (SELECT f[5] AS value, count(*) AS rows FROM e  GROUP BY 1),
tb_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM tb_v),
tb_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM tb_v)
SELECT value, rows, idx AS "index" FROM tb_i
UNION ALL SELECT NULL, 0, (SELECT n FROM tb_n)
