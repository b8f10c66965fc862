-- People (same names and birth date) covered in a category under several member ids on 2024-06-15.
SELECT upper(trim(last_name)) AS last_name, upper(trim(first_name)) AS first_name, CAST(birth_ts AS DATE) AS birth_date,
       upper(trim(category)) AS category, list_sort(list(DISTINCT m.member_id)) AS member_ids, count(DISTINCT subscriber_id) AS subscribers
FROM members m JOIN coverage_spans s USING (member_id)
WHERE upper(trim(eligible)) = 'Y' AND TIMESTAMP '2024-06-15' BETWEEN eff_ts AND term_ts
  AND trim(last_name) <> '' AND trim(first_name) <> '' AND birth_ts IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT m.member_id) > 1
