-- Affiliations with no active, actively linked account, with their link count.
SELECT f.affiliation_id, f.parent_retailer,
       CAST((SELECT count(*) FROM account_links l WHERE l.affiliation_id = f.affiliation_id) AS BIGINT) AS links,
       CASE WHEN (SELECT count(*) FROM account_links l WHERE l.affiliation_id = f.affiliation_id) = 0
            THEN 'no link' ELSE 'no active account' END AS reason
FROM affiliations f
WHERE NOT EXISTS (SELECT 1 FROM account_links l JOIN bank_accounts a ON a.account_id = l.account_id
                  WHERE l.affiliation_id = f.affiliation_id AND l.status = 1 AND a.status = 1)
