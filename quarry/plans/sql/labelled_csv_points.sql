-- Valid numeric lines as labelled points.
WITH s AS (
  SELECT line_id, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f FROM breath_numeric_lines
), n AS (
  SELECT *, list_transform(f, lambda z: CASE WHEN regexp_full_match(trim(z, ' '), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(z, ' ') AS DOUBLE))
                                  THEN TRY_CAST(trim(z, ' ') AS DOUBLE) + 0.0 END) AS nums FROM s
), v AS (SELECT *, len(f) = 6 AND coalesce(list_bool_and(list_transform(nums, lambda z: z IS NOT NULL)), true) AS ok FROM n)
SELECT line_id, nums[1] AS label, nums[2:] AS features FROM v WHERE ok
