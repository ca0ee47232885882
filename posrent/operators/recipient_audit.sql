-- Subscription problems: blank or untidy address, inactive employee or subscription.
SELECT destination_id, 'blank address' AS problem, email FROM destinations
WHERE NOT COALESCE(regexp_matches(email, '\S'), false)
UNION ALL
SELECT destination_id, 'inactive employee', email FROM destinations WHERE NOT COALESCE(employee_status = 1, false)
UNION ALL
SELECT destination_id, 'inactive subscription', email FROM destinations WHERE NOT COALESCE(status = 1, false)
UNION ALL
SELECT destination_id, 'untidy address', email FROM destinations
WHERE COALESCE(regexp_matches(email, '\S'), false)
  AND (regexp_matches(email, '^\s|\s$') OR email <> lower(email))
