-- Merchant codes under several outlets, their outlet ids and names, and whether a lease uses the code.
SELECT b.retailer, list_sort(list(b.business_id)) AS business_ids,
       list_sort(list_distinct(list(b.name))) AS names,
       EXISTS (SELECT 1 FROM leases l WHERE l.retailer = b.retailer) AS has_lease
FROM businesses b GROUP BY b.retailer HAVING count(*) > 1
