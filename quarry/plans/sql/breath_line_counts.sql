-- Lines per source file of the breath-test table.
SELECT source_file, force_code, count(*) AS lines,
       count(*) FILTER (WHERE value = '') AS empty_lines, max(line_no) AS max_line_no
FROM breath_test_lines GROUP BY source_file, force_code
