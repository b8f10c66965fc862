-- Continuous eligible periods per member and category, merging spans that overlap or touch within a day.
WITH s AS (SELECT member_id, upper(trim(category)) AS category, row_id, eff_ts, term_ts FROM coverage_spans
           WHERE upper(trim(eligible)) = 'Y'),
r AS (SELECT *, max(term_ts) OVER (PARTITION BY member_id, category ORDER BY eff_ts, term_ts, row_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
k AS (SELECT *, sum(CASE WHEN reach IS NULL OR eff_ts > reach + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY member_id, category ORDER BY eff_ts, term_ts, row_id ROWS UNBOUNDED PRECEDING) AS period FROM r)
SELECT member_id, category, min(eff_ts) AS start_ts, max(term_ts) AS end_ts, count(*) AS span_count
FROM k GROUP BY member_id, category, period
