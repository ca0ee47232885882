-- Collected rent charges per month and bank name ('' when unknown).
SELECT strftime(c.charged_at, '%Y-%m') AS month, COALESCE(i.name, '') AS bank, CAST(count(*) AS BIGINT) AS charges,
       CAST(sum(c.amount) AS DECIMAL(28, 2)) AS amount, CAST(count(DISTINCT c.retailer) AS BIGINT) AS retailers
FROM lease_charges c
LEFT JOIN businesses b ON b.retailer = c.retailer
LEFT JOIN affiliations a ON a.affiliation_id = b.affiliation_id
LEFT JOIN institutions i ON i.institution_id = a.institution_id
WHERE c.status = 1
GROUP BY 1, 2
