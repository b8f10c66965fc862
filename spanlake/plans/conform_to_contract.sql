-- Every distinct (column, value, problem) of the drug file breaking the target table rules, with its row count.
WITH d AS (
    SELECT CASE WHEN year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE year END AS year,
           CASE WHEN quarter IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE quarter END AS quarter,
           CASE WHEN ndc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE ndc END AS ndc,
           CASE WHEN labeler_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE labeler_name END AS labeler_name,
           CASE WHEN drug_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE drug_category END AS drug_category,
           CASE WHEN termination_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE termination_date END AS termination_date,
           CASE WHEN unit_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE unit_type END AS unit_type,
           CASE WHEN units_per_pkg_size IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE units_per_pkg_size END AS units_per_pkg_size,
           CASE WHEN fda_approval_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE fda_approval_date END AS fda_approval_date,
           CASE WHEN market_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE market_date END AS market_date,
           CASE WHEN fda_ther_equiv_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE fda_ther_equiv_code END AS fda_ther_equiv_code,
           CASE WHEN fda_product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE fda_product_name END AS fda_product_name,
           CASE WHEN clotting_factor_indicator IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE clotting_factor_indicator END AS clotting_factor_indicator,
           CASE WHEN pediatric_indicator IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE pediatric_indicator END AS pediatric_indicator,
           CASE WHEN package_size_intro_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE package_size_intro_date END AS package_size_intro_date,
           CASE WHEN purchased_product_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE purchased_product_date END AS purchased_product_date,
           CASE WHEN cod_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE cod_status END AS cod_status,
           CASE WHEN fda_appl_no IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE fda_appl_no END AS fda_appl_no,
           CASE WHEN reactivation_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE reactivation_date END AS reactivation_date,
           CASE WHEN line_ext_drug_indicator IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE line_ext_drug_indicator END AS line_ext_drug_indicator
    FROM drug_file_rows),
p AS (
    
SELECT 'ndc' AS column_name, ndc AS value, 'too long' AS problem FROM d WHERE length(ndc) > 11    UNION ALL SELECT 'labeler_name' AS column_name, labeler_name AS value, 'too long' AS problem FROM d WHERE length(labeler_name) > 39    UNION ALL SELECT 'drug_category' AS column_name, drug_category AS value, 'too long' AS problem FROM d WHERE length(drug_category) > 1    UNION ALL SELECT 'unit_type' AS column_name, unit_type AS value, 'too long' AS problem FROM d WHERE length(unit_type) > 3    UNION ALL SELECT 'fda_ther_equiv_code' AS column_name, fda_ther_equiv_code AS value, 'too long' AS problem FROM d WHERE length(fda_ther_equiv_code) > 2    UNION ALL SELECT 'fda_product_name' AS column_name, fda_product_name AS value, 'too long' AS problem FROM d WHERE length(fda_product_name) > 70    UNION ALL SELECT 'clotting_factor_indicator' AS column_name, clotting_factor_indicator AS value, 'too long' AS problem FROM d WHERE length(clotting_factor_indicator) > 1    UNION ALL SELECT 'pediatric_indicator' AS column_name, pediatric_indicator AS value, 'too long' AS problem FROM d WHERE length(pediatric_indicator) > 1    UNION ALL SELECT 'cod_status' AS column_name, cod_status AS value, 'too long' AS problem FROM d WHERE length(cod_status) > 2    UNION ALL SELECT 'fda_appl_no' AS column_name, fda_appl_no AS value, 'too long' AS problem FROM d WHERE length(fda_appl_no) > 7    UNION ALL SELECT 'line_ext_drug_indicator' AS column_name, line_ext_drug_indicator AS value, 'too long' AS problem FROM d WHERE length(line_ext_drug_indicator) > 1    UNION ALL SELECT 'termination_date', termination_date, 'bad date' FROM d WHERE termination_date IS NOT NULL AND NOT (regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(termination_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'fda_approval_date', fda_approval_date, 'bad date' FROM d WHERE fda_approval_date IS NOT NULL AND NOT (regexp_full_match(fda_approval_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(fda_approval_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'market_date', market_date, 'bad date' FROM d WHERE market_date IS NOT NULL AND NOT (regexp_full_match(market_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(market_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'package_size_intro_date', package_size_intro_date, 'bad date' FROM d WHERE package_size_intro_date IS NOT NULL AND NOT (regexp_full_match(package_size_intro_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(package_size_intro_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'purchased_product_date', purchased_product_date, 'bad date' FROM d WHERE purchased_product_date IS NOT NULL AND NOT (regexp_full_match(purchased_product_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(purchased_product_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'reactivation_date', reactivation_date, 'bad date' FROM d WHERE reactivation_date IS NOT NULL AND NOT (regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(reactivation_date, '%m/%d/%Y') IS NOT NULL)    UNION ALL SELECT 'units_per_pkg_size', units_per_pkg_size, 'not a number' FROM d WHERE units_per_pkg_size IS NOT NULL AND NOT (regexp_full_match(trim(units_per_pkg_size), '[+-]?[0-9]+') AND abs(TRY_CAST(trim(units_per_pkg_size) AS HUGEINT)) < 10000000000)    UNION ALL SELECT 'year', year, 'not a number' FROM d WHERE year IS NOT NULL AND NOT regexp_full_match(trim(year), '[+-]?[0-9]+')    UNION ALL SELECT 'quarter', quarter, 'not a number' FROM d WHERE quarter IS NOT NULL AND NOT regexp_full_match(trim(quarter), '[+-]?[0-9]+')    UNION ALL SELECT 'ndc', NULL, 'missing' FROM d WHERE ndc IS NULL)
SELECT column_name, value, problem, count(*) AS rows FROM p GROUP BY 1, 2, 3
