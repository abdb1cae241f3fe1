-- t holds a line's fields as text. A line is well quoted if its fields, put together again, give the line.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM patient_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'patient_id,')
), typed AS (
    SELECT line_id, file_name, array_to_string(fields, ',') = line_text AND len(fields) = 8 AS well_formed,
           [nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'None') FOR f IN fields] AS t,
           if(t[1] SIMILAR TO '-?[0-9]+', try_cast(t[1] AS BIGINT), NULL) AS patient_id,
           t[2] AS name,
           if(t[3] SIMILAR TO '-?[0-9]+', try_cast(t[3] AS INT), NULL) AS age,
           t[4] AS gender, t[5] AS blood_group, t[6] AS city, t[7] AS phone,
           if(t[8] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND t[8] >= '0001', try_cast(t[8] AS DATE), NULL)
               AS registration_date
    FROM cut
)
SELECT * EXCLUDE (well_formed, t)
FROM typed
WHERE well_formed AND patient_id IS NOT NULL
  AND (t[3] IS NULL OR age IS NOT NULL)
  AND (t[8] IS NULL OR registration_date IS NOT NULL)
