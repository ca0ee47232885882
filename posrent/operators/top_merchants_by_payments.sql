-- The twenty merchants paid the most in October 2025 (distinct paid payments), ties by code.
WITH p AS (SELECT DISTINCT payment_id, retailer, amount, generated_at FROM payments
           WHERE status = 0 AND retailer IS NOT NULL
             AND CAST(generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'),
t AS (SELECT retailer, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
      FROM p GROUP BY retailer)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, retailer) AS INTEGER) AS rank,
         retailer, payments, amount FROM t)
WHERE rank <= 20
