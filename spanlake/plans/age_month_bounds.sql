-- First and last day of the month in which each dependant turns 26.
SELECT member_id,
       CAST(date_trunc('month', CAST(birth_ts AS DATE) + INTERVAL 26 YEAR) AS TIMESTAMP) AS month_start,
       CAST(last_day(CAST(birth_ts AS DATE) + INTERVAL 26 YEAR) AS TIMESTAMP) AS month_end
FROM members WHERE upper(trim(relation)) IN ('D', 'S') AND birth_ts IS NOT NULL
