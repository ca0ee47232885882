-- Leases with one more alert where the merchant has an active ledger row owing over a month (2025-11-28 22:00).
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
SELECT l.retailer, l.parent_retailer, l.consolidate, l.amount, l.pos_count, l.status,
       CASE WHEN l.status > 0 AND EXISTS (SELECT 1 FROM ledger g WHERE g.retailer = l.retailer
                                          AND g.status > 0 AND g.months_due > 1)
            THEN l.alerts + 1 ELSE l.alerts END AS alerts,
       l.created_by, l.created_at, l.modified_by, l.modified_at, l.disabled_at, l.disabled_reason
FROM leases l
