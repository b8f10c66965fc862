-- Days, each listed once, on which a subscriber was still covered after the latest event had ended the coverage.
WITH e AS (SELECT DISTINCT row_id, subscriber_id, group_key, upper(trim(category)) AS category, upper(trim(event_type)) AS kind, entered_ts, eff_ts
           FROM enrollment_events WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) IN ('SL', 'RI', 'TM', 'SE')
             AND upper(trim(category)) <> 'X'),
t AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY subscriber_id, group_key, category ORDER BY entered_ts DESC, row_id DESC) = 1),
x AS (SELECT DISTINCT t.subscriber_id, m.member_id, t.group_key, t.category, t.eff_ts AS terminated_ts, d.day
      FROM t JOIN members m ON m.subscriber_id = t.subscriber_id AND upper(trim(m.relation)) = 'M'
      JOIN coverage_spans s ON s.member_id = m.member_id AND s.group_key = t.group_key AND upper(trim(s.category)) = t.category
                           AND upper(trim(s.eligible)) = 'Y' AND s.term_ts > t.eff_ts
      JOIN (SELECT unnest(generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2024-06-15', INTERVAL 1 DAY)) AS day) d
        ON d.day BETWEEN s.eff_ts AND s.term_ts AND CAST(d.day AS DATE) > CAST(t.eff_ts AS DATE)
      WHERE t.kind IN ('TM', 'SE'))
SELECT subscriber_id, member_id, group_key, category, terminated_ts, count(*) AS overrun_days, CAST(max(day) AS DATE) AS last_day
FROM x GROUP BY ALL
