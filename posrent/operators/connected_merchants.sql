-- Parent merchants tied by shared accounts, with the leases and balance of their group at 2025-11-28 22:00.
WITH RECURSIVE live AS (
  SELECT DISTINCT affiliation_id, account_id FROM account_links WHERE status = 1
), reach AS (
  SELECT affiliation_id AS a, affiliation_id AS b FROM (SELECT affiliation_id FROM live
                                                        UNION SELECT affiliation_id FROM affiliations)
  UNION
  SELECT r.a, y.affiliation_id
  FROM reach r JOIN live x ON x.affiliation_id = r.b JOIN live y ON y.account_id = x.account_id
), grouped AS (
  SELECT a AS affiliation_id, min(b) AS group_id, count(*) AS members FROM reach GROUP BY a
), ledger AS (
  SELECT l.parent_retailer,
         CAST((date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                         COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
               - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1))
              * l.amount AS DECIMAL(29, 2)) AS balance
  FROM leases l WHERE l.status > 0
), totals AS (
  SELECT g.group_id, count(*) AS leases, sum(l.balance) AS balance
  FROM (SELECT DISTINCT g.group_id, f.parent_retailer
        FROM affiliations f JOIN grouped g USING (affiliation_id)) g
  JOIN ledger l USING (parent_retailer)
  GROUP BY g.group_id
)
SELECT f.affiliation_id, g.group_id, g.members, COALESCE(t.leases, 0) AS leases,
       CAST(COALESCE(t.balance, 0) AS DECIMAL(38, 2)) AS balance
FROM affiliations f JOIN grouped g USING (affiliation_id) LEFT JOIN totals t ON t.group_id = g.group_id
