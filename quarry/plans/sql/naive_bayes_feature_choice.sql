-- Test accuracy of Naive Bayes on the last 150 features, and on the 150 with the largest share of variance between labels.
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
  SELECT line_id, label, indices, "values",
    CASE WHEN CAST(('0x' || substr(md5('13:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM pts WHERE NOT coalesce(list_bool_or(list_transform("values", lambda z: z < 0)), false)
), ex AS (
  SELECT line_id, label, split, j AS feature, coalesce("values"[list_position(indices, j)], 0.0) AS xv
  FROM np, range(1, (SELECT d FROM w) + 1) r(j)
), per AS (SELECT feature, label, count(*) AS n, avg(xv) AS m FROM ex WHERE split = 'train' GROUP BY ALL
), mean AS (SELECT feature, avg(xv) AS m FROM ex WHERE split = 'train' GROUP BY feature
), inner_part AS (SELECT feature, sum(n * (per.m - mean.m) ** 2) AS b FROM per JOIN mean USING (feature) GROUP BY feature
), outer_part AS (
  SELECT feature, sum((xv - mean.m) ** 2) AS v, min(xv) = max(xv) AS constant FROM ex JOIN mean USING (feature) WHERE split = 'train' GROUP BY feature
), ranked AS (
  SELECT feature, row_number() OVER (ORDER BY round(CASE WHEN constant THEN 0 ELSE b / v END, 9) DESC, feature) AS place
  FROM inner_part JOIN outer_part USING (feature)
), kept AS (
  SELECT 'best' AS choice, feature FROM ranked WHERE place <= 150
  UNION ALL SELECT 'last', j FROM range(greatest((SELECT d FROM w) - 150, 0) + 1, (SELECT d FROM w) + 1) r(j)
), cls AS (SELECT label, count(*) AS n FROM np WHERE split = 'train' GROUP BY label
), tot AS (SELECT sum(n) AS nn, count(*) AS c FROM cls
), sums AS (SELECT choice, label, feature, sum(xv) AS s FROM ex JOIN kept USING (feature) WHERE split = 'train' GROUP BY ALL
), model AS (
  SELECT choice, sums.label, feature, ln((cls.n + 1.0) / ((SELECT nn FROM tot) + (SELECT c FROM tot))) AS log_prior,
    ln((s + 1.0) / (sum(s) OVER (PARTITION BY choice, sums.label) + count(*) OVER (PARTITION BY choice, sums.label))) AS log_likelihood
  FROM sums JOIN cls USING (label)
), scores AS (
  SELECT m.choice, ex.line_id, ex.label, m.label AS cand, max(m.log_prior) + sum(ex.xv * m.log_likelihood) AS sc
  FROM ex JOIN model m USING (feature) WHERE ex.split = 'test' GROUP BY ALL
), pred AS (
  SELECT choice, line_id, label, arg_max(cand, struct_pack(sc := sc, neg := -cand)) AS prediction FROM scores GROUP BY ALL
), accuracy AS (
  SELECT choice, 100.0 * count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy_percent FROM pred GROUP BY choice
)
SELECT choice, list(CAST(feature AS INT) ORDER BY feature) AS features, any_value(accuracy_percent) AS accuracy_percent
FROM kept LEFT JOIN accuracy USING (choice) GROUP BY choice
