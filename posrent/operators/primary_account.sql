-- Per affiliation, the top active account by share (NULL lowest, ties to the lowest id).
SELECT affiliation_id, account_id, account_number, percentage FROM (
  SELECT l.affiliation_id, l.account_id, a.account_number, l.percentage,
         row_number() OVER (PARTITION BY l.affiliation_id ORDER BY l.percentage DESC NULLS LAST, l.account_id) AS rn
  FROM account_links l JOIN bank_accounts a ON a.account_id = l.account_id
  WHERE l.status = 1 AND a.status = 1)
WHERE rn = 1
