-- Well-formed payment rows without exact repeats, with their posting month.
SELECT DISTINCT payment_id, retailer, amount, status, generated_at, post_date, '20' || substr(post_date, 1, 4) AS post_month
FROM payments
WHERE payment_id IS NOT NULL AND retailer IS NOT NULL AND amount IS NOT NULL AND generated_at IS NOT NULL
  AND regexp_full_match(COALESCE(post_date, ''), '[0-9]{6}')
  AND strftime(try_strptime(post_date, '%y%m%d'), '%y%m%d') = post_date
