-- Leases, active and delinquent counts and delinquent balance per creation month at 2025-11-28 22:00.
WITH ledger AS (
  SELECT l.*,
         CASE WHEN l.consolidate = 2 THEN l.retailer ELSE l.parent_retailer END AS parent,
         date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                   COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
           - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS months_due
  FROM leases l
), ledger_b AS (
  SELECT *, CAST(months_due * amount AS DECIMAL(29, 2)) AS balance FROM ledger
)
SELECT strftime(created_at, '%Y-%m') AS cohort, CAST(count(*) AS BIGINT) AS leases,
       CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE status = 1 AND months_due > 1) AS BIGINT) AS delinquent,
       CAST(COALESCE(sum(months_due * amount) FILTER (WHERE status = 1 AND months_due > 1), 0) AS DECIMAL(38, 2)) AS balance
FROM ledger GROUP BY 1
