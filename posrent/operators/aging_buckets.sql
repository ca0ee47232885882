-- Aging bucket of each delinquency report row (run of 2025-11-28).
WITH report AS (
WITH ledger AS (
  SELECT l.*,
         CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE) AS start_date,
         COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28') AS end_date,
         (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS paid
  FROM leases l
), ledger2 AS (
  SELECT *, date_diff('month', start_date, end_date) - paid AS months_due,
         CAST(start_date + to_months(CAST(paid AS INTEGER)) AS DATE) AS due_month
  FROM ledger
), detail AS (
  SELECT p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0) AS chargeback,
         COALESCE(sum(c.amount), 0) AS lease_debit, p.generated_at
  FROM payments p
  LEFT JOIN chargebacks cb ON cb.payment_id = p.payment_id
  LEFT JOIN lease_charges c ON c.retailer = p.retailer AND c.payment_id = p.payment_id
  WHERE p.status = 0
    AND p.post_date BETWEEN '251001' AND '251031'
    AND CAST(p.generated_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
  GROUP BY p.retailer, p.payment_id, p.amount, COALESCE(cb.amount, 0), p.generated_at
), rows AS (
  SELECT COALESCE(i.name, '') AS bank, l.retailer, COALESCE(b.name, '') AS name,
         COALESCE(l.amount, 0) AS amount,
         CAST(COALESCE(l.months_due * l.amount - l.amount, 0) AS DECIMAL(29, 2)) AS balance,
         CAST(l.months_due - 1 AS INTEGER) AS months_pending,
         l.start_date,
         COALESCE(strftime(l.due_month, '%m/%Y'), '') AS due_month,
         COALESCE(l.pos_count, 0) AS pos_count, 'Activo' AS status,
         CAST(COALESCE((SELECT sum(d.amount) FROM detail d WHERE d.retailer = l.retailer), 0) AS DECIMAL(28, 2)) AS payments,
         CAST(COALESCE((SELECT sum(d.chargeback) FROM detail d WHERE d.retailer = l.retailer), 0) AS DECIMAL(28, 2)) AS chargebacks,
         CAST(COALESCE((SELECT sum(d.lease_debit) FROM detail d WHERE d.retailer = l.retailer), 0) AS DECIMAL(28, 2)) AS lease_debits,
         CAST(COALESCE((SELECT max(d.amount) FROM detail d WHERE d.retailer = l.retailer), 0) AS DECIMAL(18, 2)) AS max_payment,
         l.months_due
  FROM ledger2 l
  LEFT JOIN businesses b ON b.retailer = l.retailer
  LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  LEFT JOIN institutions i ON i.institution_id = a.institution_id
  WHERE l.status = 1 AND l.months_due > 1
)
SELECT CAST(row_number() OVER (ORDER BY months_due, retailer, name, bank, amount, balance, start_date,
                                        due_month, pos_count, payments) AS INTEGER) AS row_no,
       bank, retailer, name, amount, balance, months_pending, start_date, due_month, pos_count, status,
       payments, chargebacks, lease_debits, max_payment
FROM rows
)
SELECT row_no, retailer, months_pending, balance,
       CASE months_pending WHEN 1 THEN 30 WHEN 2 THEN 60 ELSE 90 END AS bucket,
       CASE months_pending WHEN 1 THEN '30 dias' WHEN 2 THEN '60 dias' ELSE '90 dias' END AS sheet
FROM report
