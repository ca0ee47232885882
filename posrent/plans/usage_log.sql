-- Logged calls of the nightly and monthly runs of 2025-11-28 (monthly mode Force, due that day).
WITH roster AS (
  SELECT b.retailer, a.parent_retailer, b.consolidate, sum(t.lease_amount) AS amount
  FROM terminals t
  JOIN businesses b ON b.business_id = t.business_id
  JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  WHERE t.lease_amount > 0 AND t.status = '0'
    AND (t.started_at < TIMESTAMP '2025-11-28 00:00:00' OR t.started_at_alt < TIMESTAMP '2025-11-28 00:00:00')
  GROUP BY b.retailer, a.parent_retailer, b.consolidate
)
SELECT 'sync_leases' AS name, CAST(count(*) FILTER (WHERE abs(amount) < 10000000000000000) AS BIGINT) AS calls
FROM roster
UNION ALL SELECT 'disable_stale', CAST(1 AS BIGINT)
UNION ALL SELECT 'delinquency_report', CAST(1 AS BIGINT)
UNION ALL SELECT 'inactive_report', CAST(1 AS BIGINT)
UNION ALL SELECT 'recipients', CAST(1 AS BIGINT)
