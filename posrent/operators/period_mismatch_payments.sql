-- October 2025 paid payments inside the period by exactly one of generation day or posting text.
SELECT payment_id, retailer, amount, generated_at, post_date,
       CASE WHEN CAST(generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
            THEN 'generated only' ELSE 'posted only' END AS reason
FROM payments
WHERE status = 0
  AND (CAST(generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31')
      <> COALESCE(post_date BETWEEN '251001' AND '251031', false)
