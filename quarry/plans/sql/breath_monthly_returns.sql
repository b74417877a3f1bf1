-- Lines and mean reading of every force in every month that any force has.
WITH s AS (
  SELECT DISTINCT ON (line_id) force_code,
    CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM breath_test_lines
), m AS (
  SELECT force_code, TRY_CAST(f[3] AS INT) AS year,
    list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], f[2]) AS month,
    CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS DOUBLE) END AS reading
  FROM s WHERE len(f) >= 8 AND regexp_full_match(f[3], '[0-9]{4}')
), c AS (
  SELECT force_code, year, month, count(*) AS lines, avg(reading) AS mean_reading
  FROM m WHERE month > 0 GROUP BY ALL
), g AS (
  SELECT a.force_code, b.year, b.month, coalesce(c.lines, 0) AS lines, c.mean_reading
  FROM (SELECT DISTINCT force_code FROM breath_test_lines) a
  CROSS JOIN (SELECT DISTINCT year, month FROM c) b
  LEFT JOIN c ON c.force_code = a.force_code AND c.year = b.year AND c.month = b.month
)
SELECT g.force_code, g.year, g.month, g.lines, g.mean_reading, g.lines - p.lines AS change
FROM g LEFT JOIN g p ON p.force_code = g.force_code AND p.year * 12 + p.month = g.year * 12 + g.month - 1
