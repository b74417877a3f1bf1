-- Test bitmaps with training bitmaps that differ in at most 14 pixels, by comparing all pairs.
WITH b AS (
  SELECT *, rtrim(content, ' ' || chr(13) || chr(10)) AS body FROM bitmap_files
), t AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END AS toks FROM b
), v AS (
  SELECT *, list_transform(toks, lambda z: CASE WHEN regexp_full_match(z, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(z AS DOUBLE)) THEN TRY_CAST(z AS DOUBLE) + 0.0 END) AS nums
  FROM t
), g AS (SELECT * FROM v WHERE len(toks) = 400 AND coalesce(list_bool_and(list_transform(nums, lambda z: z IS NOT NULL)), true)
), pairs AS (
  SELECT a.file_id, r.file_id AS other, len(list_filter(range(1, 401), lambda i: a.nums[i] <> r.nums[i])) AS distance
  FROM g a, g r WHERE a.dir = 'data/shapes/test' AND r.dir = 'data/shapes/train'
)
SELECT file_id, count(*) AS near_copies, arg_min(other, struct_pack(d := distance, o := other)) AS nearest_file_id, CAST(min(distance) AS INTEGER) AS distance
FROM pairs WHERE distance <= 14 GROUP BY file_id
