-- October 2025 per-merchant totals over the fanned-out payment detail.
WITH detail AS (
  SELECT p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0) AS chargeback,
         COALESCE(sum(c.amount), 0) AS lease_debit, p.generated_at
  FROM payments p
  LEFT JOIN chargebacks cb ON cb.payment_id = p.payment_id
  LEFT JOIN lease_charges c ON c.retailer = p.retailer AND c.payment_id = p.payment_id
  WHERE p.status = 0
    AND p.post_date BETWEEN '251001' AND '251031'
    AND CAST(p.generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
  GROUP BY p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0), p.generated_at
)
SELECT retailer,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS payments,
       CAST(sum(chargeback) AS DECIMAL(28, 2)) AS chargebacks,
       CAST(sum(lease_debit) AS DECIMAL(28, 2)) AS lease_debits,
       CAST(max(amount) AS DECIMAL(18, 2)) AS max_payment
FROM detail
GROUP BY retailer
