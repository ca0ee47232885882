-- Per merchant and month: distinct paid payments, chargebacks on them, and collected rent charges.
WITH p AS (SELECT DISTINCT payment_id, retailer, amount, generated_at FROM payments
           WHERE status = 0 AND retailer IS NOT NULL),
pay AS (SELECT retailer, strftime(generated_at, '%Y-%m') AS month, count(*) AS payments, sum(amount) AS paid_amount
        FROM p GROUP BY 1, 2),
cb AS (SELECT p.retailer, strftime(p.generated_at, '%Y-%m') AS month, count(*) AS chargebacks,
              sum(c.amount) AS chargeback_amount
       FROM chargebacks c JOIN p ON p.payment_id = c.payment_id GROUP BY 1, 2),
ch AS (SELECT retailer, strftime(charged_at, '%Y-%m') AS month, count(*) AS charges, sum(amount) AS charged_amount
       FROM lease_charges WHERE status = 1 GROUP BY 1, 2),
k AS (SELECT retailer, month FROM pay UNION SELECT retailer, month FROM cb UNION SELECT retailer, month FROM ch)
SELECT k.retailer, k.month,
       CAST(COALESCE(pay.payments, 0) AS BIGINT) AS payments,
       CAST(COALESCE(pay.paid_amount, 0) AS DECIMAL(28, 2)) AS paid_amount,
       CAST(COALESCE(cb.chargebacks, 0) AS BIGINT) AS chargebacks,
       CAST(COALESCE(cb.chargeback_amount, 0) AS DECIMAL(28, 2)) AS chargeback_amount,
       CAST(COALESCE(ch.charges, 0) AS BIGINT) AS charges,
       CAST(COALESCE(ch.charged_amount, 0) AS DECIMAL(28, 2)) AS charged_amount
FROM k
LEFT JOIN pay ON pay.retailer = k.retailer AND pay.month IS NOT DISTINCT FROM k.month
LEFT JOIN cb ON cb.retailer = k.retailer AND cb.month IS NOT DISTINCT FROM k.month
LEFT JOIN ch ON ch.retailer = k.retailer AND ch.month IS NOT DISTINCT FROM k.month
