-- Merchants with several lease rows: row count, distinct rows and sorted statuses.
SELECT retailer, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (retailer, parent_retailer, consolidate, amount, pos_count, status, alerts, created_by,
                            created_at, modified_by, modified_at, disabled_at, disabled_reason)) AS BIGINT) AS distinct_rows,
       list_sort(list_distinct(list(status))) AS statuses
FROM leases GROUP BY retailer HAVING count(*) > 1
