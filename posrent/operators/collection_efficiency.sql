-- Rent billed (monthly amount of leases live at each month end's 22:00 run) against
-- rent collected (collected charges dated in the month), per month from the oldest lease's month to October 2025
-- and bank name ('' when unknown); a code under two outlets counts under each.
WITH ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
    FROM generate_series((SELECT date_trunc('month', min(created_at)) FROM leases)::TIMESTAMP, TIMESTAMP '2025-10-01', INTERVAL 1 MONTH) AS g(m)
),
billed AS (
    SELECT strftime(e.d, '%Y-%m') AS month, l.retailer, count(*) AS leases, sum(l.amount) AS billed
    FROM leases l
    JOIN ends e
      ON CAST(l.created_at AS DATE) <= e.d
     AND COALESCE((l.status = 1 AND (l.disabled_at IS NULL OR l.disabled_at > e.d + INTERVAL 22 HOUR))
                  OR (l.status = 0 AND l.disabled_at > e.d + INTERVAL 22 HOUR), false)
    GROUP BY 1, 2
),
collected AS (
    SELECT strftime(c.charged_at, '%Y-%m') AS month, c.retailer, count(*) AS charges, sum(c.amount) AS collected
    FROM lease_charges c
    WHERE c.status = 1 AND c.charged_at >= (SELECT date_trunc('month', min(created_at)) FROM leases) AND c.charged_at < TIMESTAMP '2025-11-01'
    GROUP BY 1, 2
),
per_merchant AS (
    SELECT COALESCE(b.month, c.month) AS month, COALESCE(b.retailer, c.retailer) AS retailer,
           b.leases, b.billed, c.charges, c.collected
    FROM billed b FULL JOIN collected c ON b.month = c.month AND b.retailer = c.retailer
),
names AS (
    SELECT b.retailer, i.name AS bank
    FROM businesses b
    LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
    LEFT JOIN institutions i ON i.institution_id = a.institution_id
),
totals AS (
    SELECT p.month, COALESCE(n.bank, '') AS bank,
           CAST(COALESCE(sum(p.leases), 0) AS BIGINT) AS leases,
           CAST(COALESCE(sum(p.billed), 0) AS DECIMAL(28, 2)) AS billed,
           CAST(COALESCE(sum(p.charges), 0) AS BIGINT) AS charges,
           CAST(COALESCE(sum(p.collected), 0) AS DECIMAL(28, 2)) AS collected
    FROM per_merchant p LEFT JOIN names n ON n.retailer = p.retailer
    GROUP BY 1, 2
)
SELECT month, bank, leases, billed, charges, collected,
       CASE WHEN billed > 0 THEN CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS efficiency
FROM totals
