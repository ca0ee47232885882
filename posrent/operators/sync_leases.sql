-- Lease table after upserting the roster of 2025-11-28 at 22:00 by user svc_sync.
WITH roster AS (
  SELECT b.retailer, a.parent_retailer, b.consolidate,
         CAST(sum(t.lease_amount) AS DECIMAL(28, 2)) AS amount, CAST(count(t.terminal) AS BIGINT) AS pos_count
  FROM terminals t
  JOIN businesses b ON b.business_id = t.business_id
  JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  WHERE t.lease_amount > 0 AND t.status = '0'
    AND (t.started_at < TIMESTAMP '2025-11-28 00:00:00' OR t.started_at_alt < TIMESTAMP '2025-11-28 00:00:00')
  GROUP BY b.retailer, a.parent_retailer, b.consolidate
), stored AS (
  SELECT substr(retailer, 1, 19) AS retailer, substr(parent_retailer, 1, 19) AS parent_retailer,
         CAST(COALESCE(consolidate, 0) AS INTEGER) AS consolidate, CAST(amount AS DECIMAL(18, 2)) AS amount,
         CAST(pos_count AS INTEGER) AS pos_count
  FROM roster WHERE abs(amount) < 10000000000000000
), win AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY retailer
                                   ORDER BY parent_retailer DESC NULLS LAST, consolidate DESC NULLS LAST,
                                            amount DESC, pos_count DESC) AS rn
    FROM stored s) WHERE rn = 1
), synced AS (
  SELECT l.retailer,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN w.parent_retailer ELSE l.parent_retailer END AS parent_retailer,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN w.consolidate ELSE l.consolidate END AS consolidate,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN w.amount ELSE l.amount END AS amount,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN w.pos_count ELSE l.pos_count END AS pos_count,
         l.status, l.alerts, l.created_by, l.created_at,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN 'svc_sync' ELSE l.modified_by END AS modified_by,
         CASE WHEN w.retailer IS NOT NULL AND l.status > 0 THEN TIMESTAMP '2025-11-28 22:00:00' ELSE l.modified_at END AS modified_at,
         l.disabled_at, l.disabled_reason
  FROM leases l LEFT JOIN win w ON w.retailer = l.retailer
  UNION ALL
  SELECT w.retailer, w.parent_retailer, w.consolidate, w.amount, w.pos_count, 1, 0, 'svc_sync',
         TIMESTAMP '2025-11-28 22:00:00', 'svc_sync', TIMESTAMP '2025-11-28 22:00:00', NULL, NULL
  FROM win w WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.retailer = w.retailer)
)
SELECT * FROM synced
