-- Valid LibSVM points as dense vectors of the data's width.
WITH t AS (
  SELECT line_id, source_file, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS x FROM libsvm_lines
), s AS (
  SELECT *, x = '' OR starts_with(x, '#') AS skip, string_split_regex(x, ' +') AS toks FROM t
), p AS (
  SELECT *, toks[1] AS lab, toks[2:] AS ents FROM s
), q AS (
  SELECT *,
    CASE WHEN regexp_full_match(lab, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(lab AS DOUBLE) END AS label,
    list_transform(ents, lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER)) AS indices,
    list_transform(ents, lambda e: CASE WHEN regexp_full_match(e, '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(split_part(e, ':', 2) AS DOUBLE) END) AS vals
  FROM p
), v AS (
  SELECT line_id, source_file, value, skip, label, indices, vals AS "values",
    NOT skip AND label IS NOT NULL AND isfinite(label)
      AND coalesce(list_bool_and(list_transform(ents, lambda e: regexp_full_match(e, '[0-9]+:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))), true)
      AND coalesce(list_bool_and(list_transform(indices, lambda i: i IS NOT NULL AND i > 0)), true)
      AND coalesce(list_bool_and(list_transform(vals, lambda z: z IS NOT NULL AND isfinite(z))), true)
      AND coalesce(list_bool_and(list_transform(range(2, len(indices) + 1), lambda k: indices[k] > indices[k - 1])), true)
      AS ok
  FROM q
), pts AS (SELECT * FROM v WHERE ok), w AS (SELECT max(indices[len(indices)]) AS d FROM pts)
SELECT line_id, label, list_transform(range(1, (SELECT d FROM w) + 1), lambda i: coalesce("values"[list_position(indices, i)], 0.0)) AS features FROM pts
