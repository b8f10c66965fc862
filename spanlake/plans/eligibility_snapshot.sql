-- Each member's newest eligible span per category holding 2024-06-15 00:00.
SELECT member_id, category, row_id, group_key, product_id, plan_id, eff_ts, term_ts, created_ts FROM (
    SELECT member_id, upper(trim(category)) AS category, row_id, group_key, product_id, plan_id, eff_ts, term_ts, created_ts,
           row_number() OVER (PARTITION BY member_id, upper(trim(category)) ORDER BY created_ts DESC, term_ts DESC, row_id DESC) AS rn
    FROM coverage_spans
    WHERE upper(trim(eligible)) = 'Y' AND eff_ts <= TIMESTAMP '2024-06-15 00:00:00' AND TIMESTAMP '2024-06-15 00:00:00' <= term_ts)
WHERE rn = 1
