-- Lease ledger at 2025-11-28 22:00: months due, balance and first unpaid month per lease row.
SELECT l.retailer,
       CASE WHEN l.consolidate = 2 THEN l.retailer ELSE l.parent_retailer END AS parent,
       l.consolidate,
       l.amount,
       CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE) AS start_date,
       COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28') AS end_date,
       CAST((date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                       COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
             - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1))
            * l.amount AS DECIMAL(29, 2)) AS balance,
       CAST(date_diff('month', CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE),
                      COALESCE(CAST(l.disabled_at AS DATE), DATE '2025-11-28'))
            - (SELECT count(*) FROM lease_charges c WHERE c.retailer = l.retailer AND c.status = 1) AS INTEGER)
           AS months_due,
       CAST(CAST(CAST(l.created_at AS DATE) - INTERVAL 1 MONTH AS DATE)
            + to_months(CAST((SELECT count(*) FROM lease_charges c
                              WHERE c.retailer = l.retailer AND c.status = 1) AS INTEGER)) AS DATE) AS due_month,
       l.pos_count,
       l.status,
       l.alerts
FROM leases l
