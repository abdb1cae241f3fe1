SELECT l.line_id, l.file_name, r.line_id IS NOT NULL AS accepted, r.* EXCLUDE (line_id, file_name)
FROM admission_lines l
LEFT JOIN admission_records r ON r.line_id = l.line_id
WHERE line_text <> '' AND NOT starts_with(line_text, 'admission_id,')
