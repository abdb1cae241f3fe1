SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions
FROM explored_stays
GROUP BY ALL
