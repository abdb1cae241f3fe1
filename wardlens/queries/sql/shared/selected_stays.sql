SELECT f.filter_id, s.*
FROM star_stays s
JOIN saved_filters f
  ON f.department_name IN ('All', s.department_name)
 AND (f.date_from IS NULL OR f.date_to IS NULL OR s.admission_date BETWEEN f.date_from AND f.date_to)
