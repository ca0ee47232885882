-- The n-th collected charge of a merchant pays the n-th month of its lease, at 2025-11-28 22:00.
WITH lease AS (
  SELECT DISTINCT retailer, CAST(CAST(created_at AS DATE) - INTERVAL 1 MONTH AS DATE) AS start_date,
         COALESCE(CAST(disabled_at AS DATE), DATE '2025-11-28') AS end_date
  FROM leases
), charge AS (
  SELECT retailer, charge_id, charged_at,
         row_number() OVER (PARTITION BY retailer ORDER BY charged_at NULLS LAST, charge_id) AS n
  FROM lease_charges WHERE status = 1
), sized AS (
  SELECT l.*, date_diff('month', start_date, end_date) AS accrued,
         (SELECT count(*) FROM charge c WHERE c.retailer = l.retailer) AS paid
  FROM lease l
), months AS (
  SELECT s.*, unnest(range(1, greatest(accrued, paid) + 1)) AS n FROM sized s
)
SELECT m.retailer, m.start_date, m.end_date, CAST(m.n AS INTEGER) AS n,
       CAST(m.start_date + to_months(CAST(m.n - 1 AS INTEGER)) AS DATE) AS due_date, c.charge_id, c.charged_at,
       date_diff('day', CAST(m.start_date + to_months(CAST(m.n - 1 AS INTEGER)) AS DATE), CAST(c.charged_at AS DATE))
         AS days_late,
       CASE WHEN m.n > m.paid THEN 'open' WHEN m.n > m.accrued THEN 'prepaid' ELSE 'settled' END AS state
FROM months m LEFT JOIN charge c ON c.retailer = m.retailer AND c.n = m.n
