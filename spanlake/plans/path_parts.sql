-- File name, folder, schema and base name of each distinct source path.
WITH p AS (SELECT DISTINCT path, string_split(path, '/') AS s FROM sql_files)
SELECT path, s[-1] AS file_name, CASE WHEN len(s) >= 2 THEN s[-2] END AS folder_name,
       CASE WHEN len(s) >= 3 THEN s[-3] END AS schema_name,
       regexp_replace(s[-1], '(?i)\.(sql|sqlproj)$', '') AS base_name
FROM p
