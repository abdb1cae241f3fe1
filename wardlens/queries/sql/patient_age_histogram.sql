WITH ranged AS (
    SELECT gender, min(age) OVER () AS lo, max(age) OVER () AS hi, age
    FROM cleaned_patients
    WHERE age IS NOT NULL AND gender IS NOT NULL
), binned AS (
    SELECT *, (CASE WHEN hi = lo THEN 0 WHEN age = hi THEN 19 ELSE floor(20 * (age - lo) / (hi - lo)) END)::INT AS bin
    FROM ranged
)
SELECT gender, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) AS patient_count
FROM binned
GROUP BY ALL
