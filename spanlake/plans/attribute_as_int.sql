-- Attribute text values read as 32-bit integers where they are integers.
SELECT DISTINCT group_key, element, value, eff_ts,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS as_int
FROM group_attributes
