-- Disabled lease rows whose merchant was paid after the disable time.
WITH l AS (SELECT row_number() OVER () AS rid, retailer, disabled_at FROM leases
           WHERE status = 0 AND disabled_at IS NOT NULL),
p AS (SELECT DISTINCT payment_id, retailer, amount, generated_at FROM payments WHERE status = 0)
SELECT l.retailer, l.disabled_at, CAST(count(DISTINCT p.payment_id) AS BIGINT) AS payments,
       CAST(sum(p.amount) AS DECIMAL(28, 2)) AS amount, max(p.generated_at) AS last_payment
FROM l JOIN p ON p.retailer = l.retailer AND p.generated_at > l.disabled_at
GROUP BY l.rid, l.retailer, l.disabled_at
