-- Each spouse's reinstatement: the subscriber's latest applicable one in the group, else the spouse's own.
WITH sp AS (SELECT member_id, subscriber_id, group_key FROM members WHERE upper(trim(relation)) IN ('H', 'W')),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id, group_key ORDER BY entered_ts DESC, row_id DESC) AS rn
      FROM enrollment_events WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) = 'RI'
        AND upper(trim(category)) <> 'X' AND upper(trim(reason)) NOT IN ('DECD', 'CB05')
        AND upper(trim(family_ind)) IN ('A', 'B', '')) WHERE rn = 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, group_key ORDER BY entered_ts DESC, row_id DESC) AS rn
      FROM enrollment_events WHERE upper(trim(event_level)) = 'M' AND upper(trim(event_type)) = 'RI'
        AND upper(trim(category)) <> 'X' AND upper(trim(reason)) NOT IN ('DECD', 'CB05', 'BIRT', 'CONF')) WHERE rn = 1)
SELECT sp.member_id, CASE WHEN s.row_id IS NOT NULL THEN 'S' ELSE 'M' END AS source,
       coalesce(s.row_id, m.row_id) AS row_id, CASE WHEN s.row_id IS NOT NULL THEN s.eff_ts ELSE m.eff_ts END AS eff_ts
FROM sp LEFT JOIN s ON s.subscriber_id = sp.subscriber_id AND s.group_key = sp.group_key
LEFT JOIN m ON m.member_id = sp.member_id AND m.group_key = sp.group_key
WHERE s.row_id IS NOT NULL OR m.row_id IS NOT NULL
