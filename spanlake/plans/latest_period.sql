-- Drug-file rows of the greatest (year, quarter) among rows whose year and quarter are integers.
WITH d AS (
    SELECT *, CASE WHEN year NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
              CASE WHEN quarter NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND regexp_full_match(trim(quarter), '[+-]?[0-9]+') THEN TRY_CAST(trim(quarter) AS INTEGER) END AS q
    FROM drug_file_rows),
top AS (SELECT y, q FROM d WHERE y IS NOT NULL AND q IS NOT NULL ORDER BY y DESC, q DESC LIMIT 1)
SELECT CASE WHEN year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE year END AS year, CASE WHEN quarter IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE quarter END AS quarter,
       CASE WHEN ndc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE ndc END AS ndc,
       CASE WHEN fda_product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE fda_product_name END AS fda_product_name
FROM d JOIN top ON d.y = top.y AND d.q = top.q
