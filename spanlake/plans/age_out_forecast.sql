-- Dependants whose 26th-birthday month starts between 2024-06-01 and 2025-05-01.
SELECT * FROM (
    SELECT member_id, subscriber_id, group_key,
           CAST(date_trunc('month', CAST(birth_ts AS DATE) + INTERVAL 26 YEAR) AS TIMESTAMP) AS month_start,
           CAST(last_day(CAST(birth_ts AS DATE) + INTERVAL 26 YEAR) AS TIMESTAMP) AS month_end
    FROM members WHERE upper(trim(relation)) IN ('D', 'S') AND birth_ts IS NOT NULL)
WHERE month_start BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2025-05-01 00:00:00'
