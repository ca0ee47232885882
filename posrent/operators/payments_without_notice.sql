-- Distinct paid payments no notice names.
SELECT DISTINCT payment_id, retailer, amount, generated_at
FROM payments p
WHERE status = 0 AND NOT EXISTS (SELECT 1 FROM payment_notices n WHERE n.payment_id = p.payment_id)
