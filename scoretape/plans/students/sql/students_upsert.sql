SELECT *
FROM student_results
WHERE student_id IS NOT NULL AND exam_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, exam_date ORDER BY uploaded_at DESC, record_id DESC) = 1
