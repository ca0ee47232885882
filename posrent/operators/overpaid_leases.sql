-- Ledger rows at 2025-11-28 22:00 with negative months due and the credit held.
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
SELECT retailer, status, CAST(months_due AS INTEGER) AS months_due,
       CAST(-(months_due * amount) AS DECIMAL(29, 2)) AS credit
FROM ledger WHERE months_due < 0
