-- Per bank name: active leases, rent, balance and delinquent count at 2025-11-28 22:00.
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
SELECT COALESCE(i.name, '') AS bank, CAST(count(*) AS BIGINT) AS leases,
       CAST(sum(g.amount) AS DECIMAL(28, 2)) AS amount,
       CAST(sum(g.months_due * g.amount) AS DECIMAL(38, 2)) AS balance,
       CAST(count(*) FILTER (WHERE g.status = 1 AND g.months_due > 1) AS BIGINT) AS delinquent
FROM ledger g
LEFT JOIN businesses b ON b.retailer = g.retailer
LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
LEFT JOIN institutions i ON i.institution_id = a.institution_id
WHERE g.status > 0
GROUP BY 1
