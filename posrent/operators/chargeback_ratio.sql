-- Per merchant: October 2025 paid value, the chargebacks on it and their ratio.
WITH p AS (SELECT DISTINCT payment_id, retailer, amount, generated_at FROM payments
           WHERE status = 0 AND retailer IS NOT NULL
             AND CAST(generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31')
SELECT retailer, CAST(sum(amount) AS DECIMAL(28, 2)) AS paid,
       CAST(COALESCE(sum((SELECT sum(c.amount) FROM chargebacks c WHERE c.payment_id = p.payment_id)), 0)
            AS DECIMAL(28, 2)) AS charged_back,
       CASE WHEN sum(amount) <> 0 THEN
         CAST(COALESCE(sum((SELECT sum(c.amount) FROM chargebacks c WHERE c.payment_id = p.payment_id)), 0) AS DOUBLE)
         / CAST(sum(amount) AS DOUBLE) END AS ratio
FROM p GROUP BY retailer
