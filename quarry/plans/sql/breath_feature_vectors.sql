-- One-hot vector then index of day type, time band, age band and gender, concatenated per line.
WITH s AS (
  SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), e AS (SELECT line_id, f FROM s WHERE len(f) >= 8), dt_v AS (SELECT f[4] AS value, count(*) AS rows FROM e  GROUP BY 1),
dt_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM dt_v),
dt_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM dt_v), tb_v AS (SELECT f[5] AS value, count(*) AS rows FROM e  GROUP BY 1),
tb_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM tb_v),
tb_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM tb_v), ab_v AS (SELECT f[7] AS value, count(*) AS rows FROM e  GROUP BY 1),
ab_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM ab_v),
ab_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM ab_v), ge_v AS (SELECT f[8] AS value, count(*) AS rows FROM e  GROUP BY 1),
ge_i AS (SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS idx FROM ge_v),
ge_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM ge_v)
SELECT e.line_id, list_concat(list_concat(list_transform(range(CAST(dt_n.n AS BIGINT)), lambda j: CASE WHEN j = coalesce(dt_i.idx, dt_n.n) THEN 1.0 ELSE 0.0 END), [coalesce(dt_i.idx, dt_n.n)]), list_concat(list_transform(range(CAST(tb_n.n AS BIGINT)), lambda j: CASE WHEN j = coalesce(tb_i.idx, tb_n.n) THEN 1.0 ELSE 0.0 END), [coalesce(tb_i.idx, tb_n.n)]), list_concat(list_transform(range(CAST(ab_n.n AS BIGINT)), lambda j: CASE WHEN j = coalesce(ab_i.idx, ab_n.n) THEN 1.0 ELSE 0.0 END), [coalesce(ab_i.idx, ab_n.n)]), list_concat(list_transform(range(CAST(ge_n.n AS BIGINT)), lambda j: CASE WHEN j = coalesce(ge_i.idx, ge_n.n) THEN 1.0 ELSE 0.0 END), [coalesce(ge_i.idx, ge_n.n)])) AS features
FROM e LEFT JOIN dt_i ON e.f[4] = dt_i.value LEFT JOIN tb_i ON e.f[5] = tb_i.value
       LEFT JOIN ab_i ON e.f[7] = ab_i.value LEFT JOIN ge_i ON e.f[8] = ge_i.value
       CROSS JOIN dt_n CROSS JOIN tb_n CROSS JOIN ab_n CROSS JOIN ge_n
