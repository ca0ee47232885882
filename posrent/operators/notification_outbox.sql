-- The message of the Force run of 2025-11-28 22:00 (advance 2) to live type-1 subscribers of system 1.
WITH r AS (SELECT email FROM destinations
           WHERE status = 1 AND employee_status = 1 AND system_id = 1 AND type_id = 1
             AND COALESCE(regexp_matches(email, '\S'), false))
SELECT 'normal' AS kind, 'Reportes Mensuales de Arrendamiento de Equipo Pos.' AS subject,
       list_sort(list(email)) AS recipients,
       ['delinquency_export', 'delinquency_sections', 'inactive_export'] AS outputs, CAST(NULL AS VARCHAR) AS error
FROM r HAVING count(*) > 0
