-- Rent roster on 2025-11-28: billable terminals summed per merchant, parent and consolidate flag.
WITH roster AS (
  SELECT b.retailer, a.parent_retailer, b.consolidate,
         CAST(sum(t.lease_amount) AS DECIMAL(28, 2)) AS amount, CAST(count(t.terminal) AS BIGINT) AS pos_count
  FROM terminals t
  JOIN businesses b ON b.business_id = t.business_id
  JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  WHERE t.lease_amount > 0 AND t.status = '0'
    AND (t.started_at < TIMESTAMP '2025-11-28 00:00:00' OR t.started_at_alt < TIMESTAMP '2025-11-28 00:00:00')
  GROUP BY b.retailer, a.parent_retailer, b.consolidate
)
SELECT * FROM roster
