-- Newest event per subscriber by entry time, ties by greatest row id.
SELECT subscriber_id, row_id, event_type, eff_ts, entered_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY entered_ts DESC, row_id DESC) AS rn
    FROM enrollment_events) WHERE rn = 1
