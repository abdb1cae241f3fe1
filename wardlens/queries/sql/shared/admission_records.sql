-- t holds a line's fields as text. A line is well quoted if its fields, put together again, give the line.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM admission_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'admission_id,')
), texts AS (
    SELECT line_id, file_name, array_to_string(fields, ',') = line_text AND len(fields) = 13 AS well_formed,
           [nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'None') FOR f IN fields] AS t,
           [if(x SIMILAR TO '-?[0-9]+', x, NULL) FOR x IN t] AS numbers,
           [if(x SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND x >= '0001', x, NULL) FOR x IN t] AS days
    FROM cut
), typed AS (
    SELECT *,
           try_cast(numbers[1] AS BIGINT) AS admission_id, try_cast(numbers[2] AS BIGINT) AS patient_id,
           try_cast(numbers[3] AS BIGINT) AS doctor_id, try_cast(numbers[4] AS BIGINT) AS department_id,
           t[5] AS diagnosis, t[6] AS admission_type,
           try_cast(days[7] AS DATE) AS admission_date, try_cast(days[8] AS DATE) AS discharge_date,
           try_cast(numbers[9] AS INT) AS length_of_stay,
           if(t[10] SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?', try_cast(t[10] AS DECIMAL(12, 2)), NULL) AS billing_amount,
           t[11] AS insurance_type, t[12] AS discharge_status, try_cast(numbers[13] AS INT) AS readmitted_within_30_days
    FROM texts
)
SELECT * EXCLUDE (well_formed, t, numbers, days)
FROM typed
WHERE well_formed
  AND admission_id IS NOT NULL AND patient_id IS NOT NULL AND department_id IS NOT NULL AND admission_date IS NOT NULL
  AND (t[3] IS NULL OR doctor_id IS NOT NULL)
  AND (t[8] IS NULL OR discharge_date IS NOT NULL)
  AND (t[9] IS NULL OR length_of_stay IS NOT NULL)
  AND (t[10] IS NULL OR billing_amount IS NOT NULL)
  AND (t[13] IS NULL OR readmitted_within_30_days IS NOT NULL)
