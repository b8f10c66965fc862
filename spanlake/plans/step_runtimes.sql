-- Step runtimes in one global sequence, for rows whose rounded Los Angeles wall-clock
-- time lies between 2024-03-01 00:00:00 and 2024-04-30 23:59:59.
WITH kept AS (
    SELECT id, step, status, log_ts
    FROM step_log
    WHERE date_trunc('second', timezone('America/Los_Angeles', log_ts AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND)
          BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-30 23:59:59'
), seq AS (
    SELECT *,
           lead(log_ts) OVER (ORDER BY log_ts, id) AS nxt,
           min(log_ts) OVER () AS fst
    FROM kept
), timed AS (
    SELECT id, step, status,
           date_trunc('second', log_ts + INTERVAL 500 MILLISECOND) AS log_ts_utc,
           CASE WHEN nxt IS NOT NULL THEN date_diff('microsecond', log_ts, nxt)
                ELSE date_diff('microsecond', fst, log_ts) END AS runtime_us
    FROM seq
)
SELECT id, step, status, log_ts_utc, runtime_us,
       printf('%02d:%02d:%02d', (runtime_us % 86400000000) // 3600000000,
              ((runtime_us % 86400000000) // 60000000) % 60,
              ((runtime_us % 86400000000) // 1000000) % 60) AS runtime_text
FROM timed
ORDER BY id
