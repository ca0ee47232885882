-- Payment codes matching no lease, their volume, and the lease matching once trimmed and upper-cased.
SELECT p.retailer, CAST(count(*) AS BIGINT) AS rows, CAST(sum(p.amount) AS DECIMAL(28, 2)) AS amount,
       (SELECT min(l.retailer) FROM leases l
        WHERE upper(regexp_replace(l.retailer, '^\s+|\s+$', '', 'g'))
              = upper(regexp_replace(p.retailer, '^\s+|\s+$', '', 'g'))) AS fixed_match
FROM payments p
WHERE p.retailer IS NULL OR NOT EXISTS (SELECT 1 FROM leases l WHERE l.retailer = p.retailer)
GROUP BY p.retailer
