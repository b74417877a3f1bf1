-- Percent of hash-split test points predicted right.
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
), pts AS (SELECT * FROM v WHERE ok), w AS (SELECT max(indices[len(indices)]) AS d FROM pts), np AS (
  SELECT line_id, label, list_transform(range(greatest((SELECT d FROM w) - 150, 0) + 1, (SELECT d FROM w) + 1), lambda i: coalesce("values"[list_position(indices, i)], 0.0)) AS x, CASE WHEN CAST(('0x' || substr(md5('13:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM pts WHERE NOT coalesce(list_bool_or(list_transform("values", lambda z: z < 0)), false)
), ex AS (SELECT np.line_id, np.label, np.split, j - 1 AS feature, np.x[j] AS xv
  FROM np, range(1, len(np.x) + 1) r(j)
), cls AS (SELECT label, count(*) AS n FROM np WHERE split = 'train' GROUP BY label
), tot AS (SELECT sum(n) AS nn, count(*) AS c FROM cls
), sums AS (SELECT label, feature, sum(xv) AS s FROM ex WHERE split = 'train' GROUP BY label, feature
), nf AS (SELECT max(len(x)) AS f FROM np
), model AS (
  SELECT sums.label, sums.feature, ln((cls.n + 1.0) / ((SELECT nn FROM tot) + (SELECT c FROM tot))) AS log_prior,
    ln((sums.s + 1.0) / (sum(sums.s) OVER (PARTITION BY sums.label) + (SELECT f FROM nf))) AS log_likelihood
  FROM sums JOIN cls USING (label)
), scores AS (
  SELECT ex.line_id, ex.label AS truth, m.label AS cand, max(m.log_prior) + sum(ex.xv * m.log_likelihood) AS sc
  FROM ex JOIN model m ON ex.feature = m.feature WHERE ex.split = 'test' GROUP BY ex.line_id, ex.label, m.label
), pred AS (
  SELECT line_id, truth AS label, arg_max(cand, struct_pack(sc := sc, neg := -cand)) AS prediction FROM scores GROUP BY line_id, truth
)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE label = prediction) AS correct,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy_percent FROM pred
