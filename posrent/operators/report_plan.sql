-- Report plan of every November 2025 run setting (system 1).
WITH days AS (
  SELECT CAST(d AS TIMESTAMP) + INTERVAL 22 HOUR AS as_of
  FROM generate_series(DATE '2025-11-01', DATE '2025-11-30', INTERVAL 1 DAY) t(d)
), ledger AS (
  SELECT d.as_of, l.retailer, l.status,
         date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                   COALESCE(CAST(l.disabled_at AS DATE), CAST(d.as_of AS DATE)))
           - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS months_due
  FROM leases l, days d
), counts AS (
  SELECT d.as_of, (SELECT count(*) FROM ledger g LEFT JOIN businesses b ON b.retailer = g.retailer
                   WHERE g.as_of = d.as_of AND g.status = 1 AND g.months_due > 1) AS n
  FROM days d
), runs AS (
  SELECT c.as_of, c.n, m.mode, a.advance_days, s.skip_date_check
  FROM counts c, (VALUES ('Force'), ('Flexible'), ('Strict'), ('None')) m(mode),
       (VALUES (-5), (0), (2), (20), (500)) a(advance_days), (VALUES (false), (true)) s(skip_date_check)
), flags AS (
  SELECT *, skip_date_check OR date_diff('day', CAST(as_of AS DATE), last_day(CAST(as_of AS DATE))) = advance_days AS due
  FROM runs
)
SELECT CAST(1 AS BIGINT) AS system_id, as_of, mode, CAST(advance_days AS INTEGER) AS advance_days, skip_date_check, due,
       due AND mode <> 'None' AND (mode = 'Force' OR (mode = 'Flexible' AND n > 0)) AS delinquency_outputs,
       due AND mode <> 'None' AS inactive_output,
       CASE WHEN NOT due OR mode = 'None' THEN 'none' WHEN mode = 'Flexible' AND n = 0 THEN 'info' ELSE 'normal' END AS kind
FROM flags
