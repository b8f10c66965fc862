-- Whether each medical span's product and eligibility differ from its previous medical span's.
WITH m AS (SELECT * FROM coverage_spans WHERE upper(trim(category)) = 'M'),
p AS (
    SELECT c.row_id, p.row_id AS prev_row_id, p.product_id || p.eligible AS prev_state,
           row_number() OVER (PARTITION BY c.row_id ORDER BY p.created_ts DESC, p.term_ts DESC, p.row_id DESC) AS rn
    FROM m c JOIN m p ON p.member_id = c.member_id AND p.term_ts <= c.eff_ts AND p.row_id <> c.row_id)
SELECT m.row_id,
       CASE WHEN p.prev_row_id IS NULL THEN TRUE
            WHEN m.product_id || m.eligible IS NULL THEN NULL
            ELSE m.product_id || m.eligible <> coalesce(p.prev_state, '') END AS changed
FROM m LEFT JOIN p ON p.row_id = m.row_id AND p.rn = 1
