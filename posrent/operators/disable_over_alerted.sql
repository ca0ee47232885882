-- Leases with more than three alerts disabled at 2025-11-28 22:00.
SELECT retailer, parent_retailer, consolidate, amount, pos_count,
       CASE WHEN status > 0 AND alerts > 3 THEN 0 ELSE status END AS status, alerts, created_by, created_at,
       modified_by, modified_at,
       CASE WHEN status > 0 AND alerts > 3 THEN TIMESTAMP '2025-11-28 22:00:00' ELSE disabled_at END AS disabled_at,
       CASE WHEN status > 0 AND alerts > 3 THEN 'DEBITO SUSPENDIDO POR FALTA DE TRANSACCIONES'
            ELSE disabled_reason END AS disabled_reason
FROM leases
