-- Groups of person accounts, with the accounts of the same unit and how many of them hold the group.
WITH u AS (SELECT account_name, lower(regexp_extract(dn, '^(?:\\.|[^,\\])*,(.*)$', 1)) AS unit, account_flags & 2 <> 0 AS disabled, member_of
           FROM directory_users WHERE account_type = 805306368 AND account_flags & 65536 = 0),
g AS (SELECT DISTINCT account_name, unit, disabled, lower(x) AS group_dn FROM (SELECT *, unnest(member_of) AS x FROM u) WHERE x <> '')
SELECT account_name, unit, group_dn, disabled, (SELECT count(*) FROM u WHERE u.unit = g.unit) AS unit_accounts,
       (SELECT count(*) FROM g h WHERE h.unit = g.unit AND h.group_dn = g.group_dn) AS unit_holders
FROM g
