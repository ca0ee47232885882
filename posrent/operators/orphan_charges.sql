-- Distinct charges naming a missing payment, or a payment of another merchant.
SELECT c.charge_id, c.retailer, c.payment_id, c.amount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = c.payment_id) THEN 'no payment'
            ELSE 'other merchant' END AS reason
FROM (SELECT DISTINCT * FROM lease_charges WHERE payment_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = c.payment_id AND p.retailer = c.retailer)
