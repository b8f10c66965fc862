-- Distinguished-name components split on commas not escaped by a backslash, with values less their prefix.
WITH s AS (SELECT account_name, string_split(replace(dn, '\,', chr(1)), ',') AS parts FROM directory_users),
e AS (SELECT account_name, CAST(i - 1 AS INTEGER) AS position, replace(parts[i], chr(1), '\,') AS component
      FROM s, range(1, len(parts) + 1) r(i))
SELECT account_name, position, component, substr(component, 4) AS value FROM e
