-- Typed, renamed rows of the latest drug-file period that meet the target table rules, stamped 2024-10-01.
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
           CASE WHEN line_ext_drug_indicator IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE line_ext_drug_indicator END AS line_ext_drug_indicator,
           CASE WHEN year NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS y,
           CASE WHEN quarter NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AND regexp_full_match(trim(quarter), '[+-]?[0-9]+') THEN TRY_CAST(trim(quarter) AS INTEGER) END AS q
    FROM drug_file_rows),
top AS (SELECT y, q FROM d WHERE y IS NOT NULL AND q IS NOT NULL ORDER BY y DESC, q DESC LIMIT 1),
k AS (SELECT d.* FROM d JOIN top ON d.y = top.y AND d.q = top.q)
SELECT ndc AS ndc,
       labeler_name AS labelerName,
       drug_category AS drugCategory,
       CAST(try_strptime(termination_date, '%m/%d/%Y') AS TIMESTAMP) AS terminationDate,
       unit_type AS unitType,
       CAST(CAST(trim(units_per_pkg_size) AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS unitsPerPkgSize,
       CAST(try_strptime(fda_approval_date, '%m/%d/%Y') AS TIMESTAMP) AS fdaApprovalDate,
       CAST(try_strptime(market_date, '%m/%d/%Y') AS TIMESTAMP) AS marketDate,
       fda_ther_equiv_code AS fdaTherEquivCode,
       fda_product_name AS fdaProductName,
       clotting_factor_indicator AS clottingFactorIndicator,
       pediatric_indicator AS pediatricIndicator,
       CAST(try_strptime(package_size_intro_date, '%m/%d/%Y') AS TIMESTAMP) AS packageSizeIntroDate,
       CAST(try_strptime(purchased_product_date, '%m/%d/%Y') AS TIMESTAMP) AS purchasedProductDate,
       cod_status AS codStatus,
       fda_appl_no AS fdaApplNo,
       CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS TIMESTAMP) AS reactivationDate,
       line_ext_drug_indicator AS lineExtDrugIndicator,
       TIMESTAMP '2024-10-01 00:00:00' AS lastUpdateDate
FROM k WHERE NOT coalesce(length(ndc) > 11 OR length(labeler_name) > 39 OR length(drug_category) > 1 OR length(unit_type) > 3 OR length(fda_ther_equiv_code) > 2 OR length(fda_product_name) > 70 OR length(clotting_factor_indicator) > 1 OR length(pediatric_indicator) > 1 OR length(cod_status) > 2 OR length(fda_appl_no) > 7 OR length(line_ext_drug_indicator) > 1 OR (termination_date IS NOT NULL AND NOT (regexp_full_match(termination_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(termination_date, '%m/%d/%Y') IS NOT NULL)) OR (fda_approval_date IS NOT NULL AND NOT (regexp_full_match(fda_approval_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(fda_approval_date, '%m/%d/%Y') IS NOT NULL)) OR (market_date IS NOT NULL AND NOT (regexp_full_match(market_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(market_date, '%m/%d/%Y') IS NOT NULL)) OR (package_size_intro_date IS NOT NULL AND NOT (regexp_full_match(package_size_intro_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(package_size_intro_date, '%m/%d/%Y') IS NOT NULL)) OR (purchased_product_date IS NOT NULL AND NOT (regexp_full_match(purchased_product_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(purchased_product_date, '%m/%d/%Y') IS NOT NULL)) OR (reactivation_date IS NOT NULL AND NOT (regexp_full_match(reactivation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(reactivation_date, '%m/%d/%Y') IS NOT NULL)) OR (units_per_pkg_size IS NOT NULL AND NOT (regexp_full_match(trim(units_per_pkg_size), '[+-]?[0-9]+') AND abs(TRY_CAST(trim(units_per_pkg_size) AS HUGEINT)) < 10000000000)), FALSE)
