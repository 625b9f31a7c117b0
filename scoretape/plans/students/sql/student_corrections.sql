WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY student_id, exam_date ORDER BY uploaded_at, record_id) AS version_no,
        count(*) OVER (PARTITION BY student_id, exam_date) AS versions
    FROM (SELECT DISTINCT * FROM student_results)
)
SELECT
    student_id,
    exam_date,
    a.record_id AS first_record_id,
    b.record_id AS latest_record_id,
    b.uploaded_at AS corrected_at,
    concat_ws(
        ',',
        CASE WHEN a.school_id IS DISTINCT FROM b.school_id THEN 'school_id' END,
        CASE WHEN a.gender IS DISTINCT FROM b.gender THEN 'gender' END,
        CASE WHEN a.lunch IS DISTINCT FROM b.lunch THEN 'lunch' END,
        CASE WHEN a.parental_level_of_education IS DISTINCT FROM b.parental_level_of_education
            THEN 'parental_level_of_education' END,
        CASE WHEN a.test_preparation_course IS DISTINCT FROM b.test_preparation_course
            THEN 'test_preparation_course' END,
        CASE WHEN a.math_score IS DISTINCT FROM b.math_score THEN 'math_score' END,
        CASE WHEN a.reading_score IS DISTINCT FROM b.reading_score THEN 'reading_score' END,
        CASE WHEN a.writing_score IS DISTINCT FROM b.writing_score THEN 'writing_score' END
    ) AS changed_columns
FROM numbered a JOIN numbered b USING (student_id, exam_date)
WHERE a.version_no = 1 AND b.version_no = b.versions AND b.versions > 1
