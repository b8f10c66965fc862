-- Objects of reports REPT_000..REPT_999: files whose name contains the report's digits, numbered per report.
WITH ids AS (SELECT printf('REPT_%03d', i) AS report_id, printf('%03d', i) AS token FROM range(1000) t(i)),
f AS (SELECT DISTINCT path, string_split(path, '/') AS s FROM sql_files),
m AS (SELECT ids.report_id, f.path, f.s[-2] AS kind, regexp_replace(f.s[-1], '\.[^.]*$', '') AS object_name
      FROM ids JOIN f ON contains(f.s[-1], ids.token)
      WHERE NOT (regexp_replace(f.s[-1], '\.[^.]*$', '') ILIKE 'Drop_%_objects'))
SELECT report_id,
       CASE WHEN kind IN ('idx', 'proc', 'tbl', 'vw')
            THEN CAST(row_number() OVER (PARTITION BY report_id, kind IN ('idx', 'proc', 'tbl', 'vw') ORDER BY path) AS INTEGER) END AS ordinal,
       kind, object_name, path, CASE WHEN kind IN ('idx', 'proc', 'tbl', 'vw') THEN 'ok' ELSE 'unhandled' END AS status
FROM m
