-- Notices per payment month, with same-day, late and maximum lag in days.
WITH paid AS (SELECT DISTINCT payment_id, generated_at FROM payments),
lags AS (
  SELECT p.generated_at AS paid_at,
         date_diff('day', CAST(p.generated_at AS DATE), CAST(n.generated_at AS DATE)) AS lag
  FROM payment_notices n JOIN paid p ON p.payment_id = n.payment_id
)
SELECT strftime(paid_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS notices,
       CAST(count(*) FILTER (WHERE lag = 0) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE lag >= 1) AS BIGINT) AS late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1
