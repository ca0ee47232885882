-- Rent receivable per bank and month up to 2025-11-28 22:00.
WITH single AS (
  SELECT retailer FROM (SELECT DISTINCT * FROM leases) GROUP BY retailer HAVING count(*) = 1
), known AS (
  SELECT DISTINCT l.retailer, COALESCE(l.amount, 0) AS rent, date_trunc('month', l.created_at) AS first,
         date_trunc('month', COALESCE(l.disabled_at, TIMESTAMP '2025-11-28 22:00:00')) AS last
  FROM leases l JOIN single USING (retailer)
  WHERE l.created_at <= TIMESTAMP '2025-11-28 22:00:00' AND (l.disabled_at IS NULL OR l.disabled_at >= l.created_at)
), bank AS (
  SELECT k.retailer, COALESCE((
    SELECT i.name FROM businesses b LEFT JOIN affiliations f USING (affiliation_id)
                       LEFT JOIN institutions i USING (institution_id)
    WHERE b.retailer = k.retailer AND b.business_id = (SELECT min(business_id) FROM businesses c WHERE c.retailer = k.retailer)
  ), '') AS bank
  FROM known k
), moves AS (
  SELECT retailer, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month, rent AS accrued, 0 AS settled,
         0 AS collected FROM known
  UNION ALL
  SELECT c.retailer, COALESCE(date_trunc('month', c.charged_at), TIMESTAMP '2025-11-01'), 0, k.rent, COALESCE(c.amount, 0)
  FROM lease_charges c JOIN known k USING (retailer) WHERE c.status = 1
), monthly AS (
  SELECT bank, least(month, TIMESTAMP '2025-11-01') AS month, sum(accrued) AS accrued, sum(settled) AS settled,
         sum(collected) AS collected
  FROM moves JOIN bank USING (retailer) GROUP BY ALL
), every AS (
  SELECT bank, unnest(generate_series(min(month), TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)) AS month
  FROM monthly GROUP BY bank
), filled AS (
  SELECT bank, month, COALESCE(accrued, 0) AS accrued, COALESCE(settled, 0) AS settled, COALESCE(collected, 0) AS collected
  FROM every LEFT JOIN monthly USING (bank, month)
), closed AS (
  SELECT *, sum(accrued - settled) OVER (PARTITION BY bank ORDER BY month) AS closing FROM filled
)
SELECT bank, strftime(month, '%Y-%m') AS month, CAST(closing - accrued + settled AS DECIMAL(38, 2)) AS opening,
       CAST(accrued AS DECIMAL(38, 2)) AS accrued, CAST(settled AS DECIMAL(38, 2)) AS settled,
       CAST(collected AS DECIMAL(38, 2)) AS collected, CAST(settled - collected AS DECIMAL(38, 2)) AS difference,
       CAST(closing AS DECIMAL(38, 2)) AS closing
FROM closed
