-- Breath-test line ids stored more than once.
SELECT line_id, max(source_file) AS source_file, count(*) AS copies, count(DISTINCT value) = 1 AS identical FROM breath_test_lines GROUP BY line_id HAVING count(*) > 1
