-- Overdue balance per bank and aging bucket, with the share that past arrears of that age lost within a year.
WITH days AS (
  SELECT CAST(month + INTERVAL 1 MONTH - INTERVAL 3 DAY AS DATE) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', min(created_at)), TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)) AS month
        FROM leases)
), arrears AS (
  SELECT l.retailer, d.day,
         max(date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE), d.day)) - 1
         - (SELECT count(*) FROM lease_charges c
            WHERE c.retailer = l.retailer AND c.status = 1 AND CAST(c.charged_at AS DATE) <= d.day) AS months
  FROM leases l JOIN days d ON CAST(l.created_at AS DATE) <= d.day
  WHERE d.day + INTERVAL 12 MONTH <= DATE '2025-11-28'
    AND ((l.status = 1 AND l.disabled_at IS NULL)
         OR (l.status IN (0, 1) AND l.disabled_at > d.day + INTERVAL 22 HOUR))
  GROUP BY l.retailer, d.day
), outcomes AS (
  SELECT months, CASE months WHEN 1 THEN 30 WHEN 2 THEN 60 ELSE 90 END AS bucket,
         greatest(0, months - (SELECT count(*) FROM lease_charges c
                               WHERE c.retailer = a.retailer AND c.status = 1 AND CAST(c.charged_at AS DATE) > a.day
                                 AND CAST(c.charged_at AS DATE) <= a.day + INTERVAL 12 MONTH)) AS lost
  FROM arrears a WHERE months > 0
), rates AS (
  SELECT bucket, sum(lost) / sum(months) AS loss_rate FROM outcomes GROUP BY bucket
), overdue AS (
  SELECT l.retailer, l.amount,
         date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                   COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
         - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) - 1 AS months
  FROM leases l WHERE l.status = 1
), by_bank AS (
  SELECT COALESCE(i.name, '') AS bank, CASE o.months WHEN 1 THEN 30 WHEN 2 THEN 60 ELSE 90 END AS bucket,
         CAST(sum(COALESCE(o.months * o.amount, 0)) AS DECIMAL(38, 2)) AS balance
  FROM overdue o
  LEFT JOIN businesses b ON b.retailer = o.retailer
  LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  LEFT JOIN institutions i ON i.institution_id = a.institution_id
  WHERE o.months > 0
  GROUP BY 1, 2
)
SELECT bank, bucket, balance, loss_rate, CAST(balance AS DOUBLE) * loss_rate AS provision
FROM by_bank LEFT JOIN rates USING (bucket)
