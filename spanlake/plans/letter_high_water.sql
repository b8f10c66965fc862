-- Latest creation and key date and letter count per (letter, member, trimmed group id).
SELECT upper(trim(letter_id)) AS letter_id, member_id, trim(group_id) AS group_id,
       max(created_ts) AS last_created, max(key_ts) AS last_key, count(*) AS letters
FROM letter_history GROUP BY 1, 2, 3
