-- Substring flags over masked SQL: DELETED.*, audit.ProcessLog and usp_LogStep, ignoring case.
WITH m AS (SELECT path, lower(regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g')) AS masked
           FROM (SELECT DISTINCT path, content FROM sql_files) WHERE lower(path) LIKE '%.sql')
SELECT path, CASE WHEN contains(masked, 'deleted.*') THEN 'Y' ELSE 'N' END AS contains_deleted_star,
       CASE WHEN contains(masked, 'audit.processlog') THEN 'Y' ELSE 'N' END AS calls_log_table,
       CASE WHEN contains(masked, 'usp_logstep') THEN 'Y' ELSE 'N' END AS calls_log_procedure
FROM m
