-- Rank of each bitmap file's name within its folder.
SELECT file_id, dir, file_name, row_number() OVER (PARTITION BY dir ORDER BY file_name) - 1 AS label FROM bitmap_files
