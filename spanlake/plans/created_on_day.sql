-- Spans created on 2016-12-11, 30 days before 2017-01-10.
SELECT row_id, member_id, created_ts, product_id FROM coverage_spans
WHERE CAST(created_ts AS DATE) = DATE '2017-01-10' - INTERVAL 30 DAY
