-- Bitmap files and valid files per folder and shape.
WITH b AS (
  SELECT *, rtrim(content, ' ' || chr(13) || chr(10)) AS body FROM bitmap_files
), t AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END AS toks FROM b
), v AS (
  SELECT *, list_transform(toks, lambda z: CASE WHEN regexp_full_match(z, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(z AS DOUBLE)) THEN TRY_CAST(z AS DOUBLE) + 0.0 END) AS nums,
    split_part(file_name, '_', 1) AS prefix FROM t
), g AS (
  SELECT *, len(toks) = 400 AND coalesce(list_bool_and(list_transform(nums, lambda z: z IS NOT NULL)), true) AS ok,
    CASE prefix WHEN 'bars' THEN 0 WHEN 'cross' THEN 1 WHEN 'disc' THEN 2 WHEN 'frame' THEN 3
                WHEN 'ring' THEN 4 WHEN 'wedge' THEN 5 END AS label FROM v
)
SELECT dir, CASE WHEN label IS NOT NULL THEN prefix END AS shape, count(*) AS files, count(*) FILTER (WHERE ok) AS valid_files FROM g GROUP BY 1, 2
