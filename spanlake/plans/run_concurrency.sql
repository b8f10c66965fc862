-- Runs in progress per hour, counted at every instant at which their number can rise.
WITH r AS (SELECT run_id, min(log_ts) AS a, max(log_ts) AS b FROM step_log GROUP BY run_id),
h AS (SELECT unnest(generate_series(date_trunc('hour', (SELECT min(a) FROM r)), (SELECT max(b) FROM r), INTERVAL 1 HOUR)) AS hour),
t AS (SELECT hour, hour AS instant FROM h UNION SELECT date_trunc('hour', a), a FROM r),
c AS (SELECT hour, instant, count(*) AS n FROM t JOIN r ON instant BETWEEN a AND b GROUP BY hour, instant)
SELECT hour, (SELECT count(*) FROM r WHERE a < hour + INTERVAL 1 HOUR AND b >= hour) AS runs, max(n) AS peak, arg_min(instant, (-n, instant)) AS peak_ts
FROM c GROUP BY hour
