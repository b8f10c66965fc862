-- Each distinct package-size text as thousandths in decimal(10,3).
WITH t AS (SELECT DISTINCT units_per_pkg_size AS units_text FROM drug_file_rows),
v AS (SELECT units_text,
             CASE WHEN units_text IS NULL OR units_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL
                  WHEN regexp_full_match(trim(units_text), '[+-]?[0-9]+') AND abs(TRY_CAST(trim(units_text) AS HUGEINT)) < 10000000000
                  THEN CAST(CAST(trim(units_text) AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) END AS value
      FROM t)
SELECT units_text, value, (units_text IS NOT NULL AND units_text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND value IS NULL) AS bad FROM v
