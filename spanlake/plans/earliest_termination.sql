-- Least effective date and event count among each subscriber's terminations of the latest entry date.
WITH t AS (
    SELECT DISTINCT row_id, subscriber_id, eff_ts, entered_ts FROM enrollment_events
    WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) IN ('TM', 'SE')
      AND upper(trim(category)) <> 'X' AND upper(trim(reason)) NOT IN ('DECD', 'CB05')),
r AS (SELECT *, dense_rank() OVER (PARTITION BY subscriber_id ORDER BY CAST(entered_ts AS DATE) DESC) AS rk FROM t)
SELECT subscriber_id, min(eff_ts) AS term_ts, count(DISTINCT row_id) AS events FROM r WHERE rk = 1 GROUP BY subscriber_id
