-- Accuracy of multinomial Naive Bayes on the hash-split numeric lines, label in the first field.
WITH s AS (
  SELECT line_id, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f FROM breath_numeric_lines
), n AS (
  SELECT *, list_transform(f, lambda z: CASE WHEN regexp_full_match(trim(z, ' '), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(z, ' ') AS DOUBLE))
                                  THEN TRY_CAST(trim(z, ' ') AS DOUBLE) + 0.0 END) AS nums FROM s
), pts AS (
  SELECT line_id, nums[1] AS label, nums[2:] AS x,
    CAST(('0x' || substr(md5('13:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 AS train
  FROM n WHERE len(f) = 6 AND coalesce(list_bool_and(list_transform(nums, lambda z: z IS NOT NULL)), true)
    AND NOT list_bool_or(list_transform(nums[2:], lambda z: z < 0))
), cls AS (SELECT label, count(*) AS n FROM pts WHERE train GROUP BY label
), sums AS (SELECT label, j, sum(x[j]) AS s FROM pts, range(1, 6) r(j) WHERE train GROUP BY label, j
), model AS (
  SELECT label, j, ln((n + 1.0) / ((SELECT sum(n) FROM cls) + (SELECT count(*) FROM cls))) AS prior,
    ln((s + 1.0) / (sum(s) OVER (PARTITION BY label) + 5)) AS likelihood FROM sums JOIN cls USING (label)
), scores AS (
  SELECT line_id, p.label AS truth, m.label AS cand, max(prior) + sum(x[j] * likelihood) AS sc FROM pts p, model m WHERE NOT train GROUP BY ALL
), pred AS (SELECT truth, arg_max(cand, struct_pack(sc := sc, neg := -cand)) AS cand FROM scores GROUP BY line_id, truth)
SELECT (SELECT count(*) FROM pts WHERE train) AS train_rows, (SELECT count(*) FROM pts WHERE NOT train) AS test_rows,
  (SELECT 100.0 * avg(CAST(truth = cand AS INTEGER)) FROM pred) AS accuracy_percent
