-- Debit candidates of each day 2025-11-01..28 over the given leases, tagged with the day.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-11-01', DATE '2025-11-28', INTERVAL 1 DAY) t(d)
), paid AS (
  SELECT l.retailer, count(*) FILTER (WHERE c.status = 1) AS n
  FROM (SELECT DISTINCT retailer FROM leases) l LEFT JOIN lease_charges c ON c.retailer = l.retailer
  GROUP BY l.retailer
), ledger AS (
  SELECT d.day, l.*, CASE WHEN l.consolidate = 2 THEN l.retailer ELSE l.parent_retailer END AS parent,
         CAST(date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                        COALESCE(CAST(l.disabled_at AS DATE), d.day)) - p.n AS INTEGER) AS months_due,
         CAST(CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE) + to_months(CAST(p.n AS INTEGER)) AS DATE) AS due_month
  FROM leases l JOIN paid p ON p.retailer = l.retailer, days d
), acct AS (
  SELECT affiliation_id, account_number FROM (
    SELECT l.affiliation_id, a.account_number,
           row_number() OVER (PARTITION BY l.affiliation_id ORDER BY l.percentage DESC NULLS LAST, l.account_id) AS rn
    FROM account_links l JOIN bank_accounts a ON a.account_id = l.account_id
    WHERE l.status = 1 AND a.status = 1) WHERE rn = 1
), picked AS (
  SELECT DISTINCT g.day, g.retailer, g.parent, g.amount, CAST(g.months_due * g.amount AS DECIMAL(29, 2)) AS balance,
         g.due_month, g.months_due, g.pos_count, p.payment_id, f.vat_id, f.mcc, b.name, b.address, f.legal_name,
         f.tax_id, i.abbreviation AS bank, ac.account_number, i.third_party_id, i.gl_credit, i.gl_lease, i.gl_accrual,
         i.gl_vat_registered, i.gl_vat_unregistered,
         'ARR EQ POS ' || i.abbreviation || ' ' || strftime(g.day, '%d-%m-%Y') AS memo
  FROM ledger g
  JOIN payments p ON p.retailer = g.retailer
  JOIN payment_notices n ON n.payment_id = p.payment_id AND CAST(n.generated_at AS DATE) = g.day
  LEFT JOIN businesses b ON b.retailer = g.retailer
  LEFT JOIN affiliations f ON f.affiliation_id = b.affiliation_id
  LEFT JOIN institutions i ON i.institution_id = f.institution_id
  LEFT JOIN acct ac ON ac.affiliation_id = b.affiliation_id
  WHERE g.status > 0 AND g.months_due * g.amount > 0 AND p.status = 0
)
SELECT day, retailer, payment_id, balance, months_due, COALESCE(bank, '') AS bank,
       COALESCE(account_number, '') AS account_number, memo
FROM picked
