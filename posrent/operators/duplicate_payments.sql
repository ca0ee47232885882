-- Payment ids with more than one row, and whether all copies agree.
SELECT payment_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (payment_id, retailer, amount, status, generated_at, post_date)) = 1 AS identical
FROM payments GROUP BY payment_id HAVING count(*) > 1
