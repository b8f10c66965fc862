-- First subscriber selection (SL, category not X) per subscriber by entry time, ties by least row id.
SELECT subscriber_id, row_id, group_key, category, eff_ts, entered_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY entered_ts, row_id) AS rn
    FROM enrollment_events
    WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) = 'SL' AND upper(trim(category)) <> 'X')
WHERE rn = 1
