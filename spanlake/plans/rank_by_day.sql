-- Dense rank of subscriber terminations by entry date, latest date first, one row per row id.
WITH t AS (
    SELECT DISTINCT row_id, subscriber_id, group_key, eff_ts, entered_ts FROM enrollment_events
    WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) IN ('TM', 'SE')
      AND upper(trim(category)) <> 'X' AND upper(trim(reason)) NOT IN ('DECD', 'CB05'))
SELECT row_id, subscriber_id, group_key, eff_ts, entered_ts,
       CAST(dense_rank() OVER (PARTITION BY subscriber_id ORDER BY CAST(entered_ts AS DATE) DESC) AS INTEGER) AS day_rank
FROM t
