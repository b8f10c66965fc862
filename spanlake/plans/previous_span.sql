-- For each medical span, the member's newest other medical span that ended by its start.
WITH m AS (SELECT * FROM coverage_spans WHERE upper(trim(category)) = 'M'),
p AS (
    SELECT c.row_id, p.row_id AS prev_row_id, p.product_id AS prev_product_id, p.eligible AS prev_eligible,
           row_number() OVER (PARTITION BY c.row_id ORDER BY p.created_ts DESC, p.term_ts DESC, p.row_id DESC) AS rn
    FROM m c JOIN m p ON p.member_id = c.member_id AND p.term_ts <= c.eff_ts AND p.row_id <> c.row_id)
SELECT m.row_id, p.prev_row_id, p.prev_product_id, p.prev_eligible
FROM m LEFT JOIN p ON p.row_id = m.row_id AND p.rn = 1
