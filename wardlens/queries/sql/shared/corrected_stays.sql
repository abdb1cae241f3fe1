SELECT * EXCLUDE (received_at), 'unchanged' AS origin, NULL::BIGINT AS update_id
FROM admissions
WHERE admission_id NOT IN (SELECT admission_id FROM admission_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at),
       CASE WHEN admission_id IN (SELECT admission_id FROM admissions) THEN 'updated' ELSE 'inserted' END AS origin
FROM admission_updates
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY updated_at DESC, update_id DESC) = 1
