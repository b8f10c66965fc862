-- Distinct non-missing texts of the six drug-file date columns, parsed as M/D/YYYY real dates.
WITH t AS (
    SELECT DISTINCT text FROM (
        SELECT termination_date AS text FROM drug_file_rows UNION ALL SELECT fda_approval_date FROM drug_file_rows
        UNION ALL SELECT market_date FROM drug_file_rows UNION ALL SELECT package_size_intro_date FROM drug_file_rows
        UNION ALL SELECT purchased_product_date FROM drug_file_rows UNION ALL SELECT reactivation_date FROM drug_file_rows)
    WHERE text IS NOT NULL AND text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))
SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(text, '%m/%d/%Y') END AS parsed,
       NOT coalesce(regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(text, '%m/%d/%Y') IS NOT NULL, FALSE) AS bad
FROM t
