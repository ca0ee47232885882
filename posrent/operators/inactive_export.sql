-- Inactive report rows as exported (run of 2025-11-28).
WITH ledger AS (
  SELECT l.*,
         CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE) AS start_date,
         COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28') AS end_date,
         (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS paid
  FROM leases l
), rows AS (
  SELECT COALESCE(i.name, '') AS bank, l.retailer, COALESCE(b.name, '') AS name, COALESCE(l.amount, 0) AS amount,
         CAST(COALESCE((date_diff('month', l.start_date, l.end_date) - l.paid) * l.amount, 0)
              AS DECIMAL(29, 2)) AS balance,
         CAST(date_diff('month', l.start_date, l.end_date) - l.paid AS INTEGER) AS months_pending,
         l.start_date, l.end_date, COALESCE(l.pos_count, 0) AS pos_count, 'Inactivo' AS status
  FROM ledger l
  LEFT JOIN businesses b ON b.retailer = l.retailer
  LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  LEFT JOIN institutions i ON i.institution_id = a.institution_id
  WHERE l.status = 0
)
SELECT CAST(row_number() OVER (ORDER BY months_pending, retailer, name, bank, amount, balance, start_date,
                                        end_date, pos_count) AS INTEGER) AS row_no,
       bank, retailer, name, amount, balance, months_pending, start_date, end_date, pos_count, status
FROM rows
