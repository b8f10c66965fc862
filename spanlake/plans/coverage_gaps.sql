-- Lapses between consecutive continuous eligible periods (spans merged when they overlap or touch within a day).
WITH s AS (SELECT member_id, upper(trim(category)) AS category, row_id, eff_ts, term_ts FROM coverage_spans
           WHERE upper(trim(eligible)) = 'Y'),
r AS (SELECT *, max(term_ts) OVER (PARTITION BY member_id, category ORDER BY eff_ts, term_ts, row_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
k AS (SELECT *, sum(CASE WHEN reach IS NULL OR eff_ts > reach + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY member_id, category ORDER BY eff_ts, term_ts, row_id ROWS UNBOUNDED PRECEDING) AS period FROM r),
p AS (SELECT member_id, category, min(eff_ts) AS start_ts, max(term_ts) AS end_ts FROM k GROUP BY member_id, category, period),
n AS (SELECT *, lead(start_ts) OVER (PARTITION BY member_id, category ORDER BY start_ts) AS nxt FROM p)
SELECT member_id, category, CAST(CAST(end_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS gap_start,
       CAST(CAST(nxt AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS gap_end,
       CAST(date_diff('day', CAST(end_ts AS DATE), CAST(nxt AS DATE)) - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt IS NOT NULL
