-- Subscriber terminations with the ORCN values of their group valid (half-open) on the effective date.
WITH t AS (
    SELECT DISTINCT row_id, group_key, eff_ts FROM enrollment_events
    WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) IN ('TM', 'SE')
      AND upper(trim(category)) <> 'X' AND upper(trim(reason)) NOT IN ('DECD', 'CB05'))
SELECT DISTINCT t.row_id, a.eff_ts AS attr_eff_ts, upper(trim(a.value)) AS value
FROM t JOIN group_attributes a ON a.group_key = t.group_key AND upper(trim(a.element)) = 'ORCN'
 AND a.eff_ts <= t.eff_ts AND t.eff_ts < a.term_ts
