-- October 2025 payments counted more than once by the period detail, or with several chargebacks.
WITH detail AS (
  SELECT p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0) AS chargeback, p.generated_at
  FROM payments p
  LEFT JOIN chargebacks cb ON cb.payment_id = p.payment_id
  LEFT JOIN lease_charges c ON c.retailer = p.retailer AND c.payment_id = p.payment_id
  WHERE p.status = 0
    AND p.post_date BETWEEN '251001' AND '251031'
    AND CAST(p.generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
  GROUP BY p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0), p.generated_at
)
SELECT d.payment_id, min(d.retailer) AS retailer, CAST(count(*) AS BIGINT) AS detail_rows,
       CAST((SELECT count(*) FROM chargebacks c WHERE c.payment_id = d.payment_id) AS BIGINT) AS chargebacks,
       CAST(sum(d.amount) AS DECIMAL(28, 2)) AS counted_amount, CAST(max(d.amount) AS DECIMAL(18, 2)) AS true_amount
FROM detail d
GROUP BY d.payment_id
HAVING count(*) > 1 OR (SELECT count(*) FROM chargebacks c WHERE c.payment_id = d.payment_id) >= 2
