-- October 2025 payment detail: row-level joins to chargebacks and charges, grouped on five keys.
SELECT p.retailer, p.payment_id, p.amount,
       CAST(COALESCE(cb.amount, 0) AS DECIMAL(18, 2)) AS chargeback,
       CAST(COALESCE(sum(c.amount), 0) AS DECIMAL(28, 2)) AS lease_debit,
       p.generated_at AS payment_date
FROM payments p
LEFT JOIN chargebacks cb ON cb.payment_id = p.payment_id
LEFT JOIN lease_charges c ON c.retailer = p.retailer AND c.payment_id = p.payment_id
WHERE p.status = 0
  AND p.post_date BETWEEN '251001' AND '251031'
  AND CAST(p.generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
GROUP BY p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0), p.generated_at
