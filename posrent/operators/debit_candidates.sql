-- Payments that can be debited on 2025-11-28: noticed that day, paid, merchant active and owing.
WITH ledger AS (
  SELECT l.*,
         CASE WHEN l.consolidate = 2 THEN l.retailer ELSE l.parent_retailer END AS parent,
         date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                   COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
           - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS months_due
  FROM leases l
), ledger_b AS (
  SELECT *, CAST(months_due * amount AS DECIMAL(29, 2)) AS balance FROM ledger
), full_ledger AS (
  SELECT g.*, CAST(CAST(CAST(g.created_at AS DATE) - INTERVAL 1 MONTH AS DATE)
                   + to_months(CAST((SELECT count(*) FROM lease_charges c
                                     WHERE c.retailer = g.retailer AND c.status = 1) AS INTEGER)) AS DATE) AS due_month,
         CAST(g.months_due * g.amount AS DECIMAL(29, 2)) AS balance
  FROM ledger g
), acct AS (
  SELECT affiliation_id, account_number FROM (
    SELECT l.affiliation_id, a.account_number,
           row_number() OVER (PARTITION BY l.affiliation_id ORDER BY l.percentage DESC NULLS LAST, l.account_id) AS rn
    FROM account_links l JOIN bank_accounts a ON a.account_id = l.account_id
    WHERE l.status = 1 AND a.status = 1) WHERE rn = 1
), picked AS (
  SELECT DISTINCT g.retailer, g.parent, g.amount, g.balance, g.due_month, CAST(g.months_due AS INTEGER) AS months_due,
         g.pos_count, p.payment_id, f.vat_id, f.mcc, b.name, b.address, f.legal_name, f.tax_id,
         i.abbreviation AS bank, ac.account_number, i.third_party_id, i.gl_credit, i.gl_lease, i.gl_accrual,
         i.gl_vat_registered, i.gl_vat_unregistered,
         CASE WHEN i.abbreviation IS NULL THEN NULL ELSE 'ARR EQ POS ' || i.abbreviation || ' 28-11-2025' END AS memo
  FROM full_ledger g
  JOIN payments p ON p.retailer = g.retailer
  JOIN payment_notices n ON n.payment_id = p.payment_id
  LEFT JOIN businesses b ON b.retailer = g.retailer
  LEFT JOIN affiliations f ON f.affiliation_id = b.affiliation_id
  LEFT JOIN institutions i ON i.institution_id = f.institution_id
  LEFT JOIN acct ac ON ac.affiliation_id = b.affiliation_id
  WHERE CAST(n.generated_at AS DATE) = DATE '2025-11-28' AND g.status > 0 AND g.balance > 0 AND p.status = 0
)
SELECT retailer, parent, amount, balance, due_month, months_due, pos_count, payment_id,
       COALESCE(vat_id, '') AS vat_id, COALESCE(mcc, '') AS mcc, COALESCE(name, '') AS name,
       COALESCE(address, '') AS address, COALESCE(legal_name, '') AS legal_name, COALESCE(tax_id, '') AS tax_id,
       COALESCE(bank, '') AS bank, COALESCE(account_number, '') AS account_number, third_party_id, gl_credit,
       gl_lease, gl_accrual, gl_vat_registered, gl_vat_unregistered, memo
FROM picked
