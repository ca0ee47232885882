-- Disabled leases whose merchant has an accepted roster row on 2025-11-28.
WITH roster AS (
  SELECT b.retailer, a.parent_retailer, b.consolidate,
         CAST(sum(t.lease_amount) AS DECIMAL(28, 2)) AS amount, CAST(count(t.terminal) AS BIGINT) AS pos_count
  FROM terminals t
  JOIN businesses b ON b.business_id = t.business_id
  JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  WHERE t.lease_amount > 0 AND t.status = '0'
    AND (t.started_at < TIMESTAMP '2025-11-28 00:00:00' OR t.started_at_alt < TIMESTAMP '2025-11-28 00:00:00')
  GROUP BY b.retailer, a.parent_retailer, b.consolidate
), winners AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY retailer
                                   ORDER BY parent_retailer DESC NULLS LAST, consolidate DESC NULLS LAST,
                                            amount DESC, pos_count DESC) AS rn
    FROM roster r WHERE abs(amount) < 10000000000000000) WHERE rn = 1
)
SELECT l.retailer, l.disabled_at, l.disabled_reason, w.amount AS roster_amount, w.pos_count AS roster_pos_count
FROM leases l JOIN winners w ON w.retailer = l.retailer
WHERE l.status = 0
