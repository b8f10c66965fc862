-- Normal accounts whose password can expire.
SELECT account_name, account_type, account_flags, dn FROM directory_users
WHERE account_type = 805306368 AND (account_flags & 65536) = 0
