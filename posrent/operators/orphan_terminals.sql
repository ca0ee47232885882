-- Terminals whose outlet is missing, or whose outlet has no (known) parent merchant.
SELECT t.terminal_id, t.terminal, t.business_id, t.lease_amount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = t.business_id) THEN 'no business'
            ELSE 'no affiliation' END AS reason
FROM terminals t
WHERE NOT EXISTS (SELECT 1 FROM businesses b JOIN affiliations a ON a.affiliation_id = b.affiliation_id
                  WHERE b.business_id = t.business_id)
