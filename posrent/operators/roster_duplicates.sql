-- Merchants with several roster rows on 2025-11-28, their parents and the winning row.
WITH roster AS (
  SELECT b.retailer, a.parent_retailer, b.consolidate,
         CAST(sum(t.lease_amount) AS DECIMAL(28, 2)) AS amount, CAST(count(t.terminal) AS BIGINT) AS pos_count
  FROM terminals t
  JOIN businesses b ON b.business_id = t.business_id
  JOIN affiliations a ON a.affiliation_id = b.affiliation_id
  WHERE t.lease_amount > 0 AND t.status = '0'
    AND (t.started_at < TIMESTAMP '2025-11-28 00:00:00' OR t.started_at_alt < TIMESTAMP '2025-11-28 00:00:00')
  GROUP BY b.retailer, a.parent_retailer, b.consolidate
)
SELECT r.retailer, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(r.parent_retailer))) AS parents,
       (SELECT w.parent_retailer FROM roster w WHERE w.retailer = r.retailer
        ORDER BY w.parent_retailer DESC NULLS LAST, w.consolidate DESC NULLS LAST, w.amount DESC LIMIT 1) AS winner_parent,
       (SELECT w.consolidate FROM roster w WHERE w.retailer = r.retailer
        ORDER BY w.parent_retailer DESC NULLS LAST, w.consolidate DESC NULLS LAST, w.amount DESC LIMIT 1) AS winner_consolidate,
       (SELECT w.amount FROM roster w WHERE w.retailer = r.retailer
        ORDER BY w.parent_retailer DESC NULLS LAST, w.consolidate DESC NULLS LAST, w.amount DESC LIMIT 1) AS winner_amount
FROM roster r
GROUP BY r.retailer
HAVING count(*) > 1
