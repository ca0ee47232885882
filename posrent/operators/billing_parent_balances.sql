-- Active-lease receivables per billing parent at 2025-11-28 22:00.
WITH ledger AS (
  SELECT l.*,
         CASE WHEN l.consolidate = 2 THEN l.retailer ELSE l.parent_retailer END AS parent,
         date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                   COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
           - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS months_due
  FROM leases l
), ledger_b AS (
  SELECT *, CAST(months_due * amount AS DECIMAL(29, 2)) AS balance FROM ledger
), ledger_c AS (SELECT *, CAST(months_due * amount AS DECIMAL(29, 2)) AS bal FROM ledger)
SELECT parent, CAST(count(*) AS BIGINT) AS leases, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount,
       CAST(sum(bal) AS DECIMAL(38, 2)) AS balance, CAST(sum(months_due) AS BIGINT) AS months_due,
       CAST(max(months_due) AS INTEGER) AS max_months_due
FROM ledger_c WHERE status > 0 GROUP BY parent
