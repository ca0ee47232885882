-- Lease table after the sweep, on 2025-11-28 at 22:00, of leases not touched that day.
SELECT retailer, parent_retailer, consolidate, amount, pos_count,
       CASE WHEN stale THEN 0 ELSE status END AS status, alerts, created_by, created_at, modified_by, modified_at,
       CASE WHEN stale THEN TIMESTAMP '2025-11-28 22:00:00' ELSE disabled_at END AS disabled_at,
       CASE WHEN stale THEN 'DEBITO SUSPENDIDO POR ADMINISTRATIVOS' ELSE disabled_reason END AS disabled_reason
FROM (SELECT *, COALESCE(status > 0 AND (CAST(modified_at AS DATE) < DATE '2025-11-28'
                         OR (modified_at IS NULL AND CAST(created_at AS DATE) < DATE '2025-11-28')), false) AS stale
      FROM leases)
