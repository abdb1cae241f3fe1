WITH ranged AS (
    SELECT filter_id, gender, age, min(age) OVER selection AS lo, max(age) OVER selection AS hi
    FROM selected_stays
    WHERE age IS NOT NULL AND gender IS NOT NULL
    WINDOW selection AS (PARTITION BY filter_id)
), binned AS (
    SELECT *, (CASE WHEN hi = lo THEN 0 WHEN age = hi THEN 19 ELSE floor(20 * (age - lo) / (hi - lo)) END)::INT AS bin
    FROM ranged
)
SELECT filter_id, gender, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) AS admissions
FROM binned
GROUP BY ALL
