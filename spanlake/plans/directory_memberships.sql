-- One row per person account and group; accounts with no groups under the disabled-users unit get their unit.
WITH p AS (SELECT * FROM directory_users WHERE account_type = 805306368 AND (account_flags & 65536) = 0
           AND account_name IS NOT NULL AND account_name <> ''),
g AS (SELECT account_name, unnest(member_of) AS grp FROM p WHERE len(member_of) > 0)
SELECT account_name, substr(replace(string_split(replace(grp, '\,', chr(1)), ',')[1], chr(1), '\,'), 4) AS group_name FROM g
UNION ALL
SELECT account_name, substr(replace(string_split(replace(dn, '\,', chr(1)), ',')[2], chr(1), '\,'), 4)
FROM p WHERE (member_of IS NULL OR len(member_of) = 0) AND contains(dn, 'OU=Disabled Users')
