-- Live subscriptions with a usable address, as stored.
SELECT destination_id, system_id, type_id, email FROM destinations
WHERE status = 1 AND employee_status = 1 AND COALESCE(regexp_matches(email, '\S'), false)
