WITH sittings AS (
    SELECT *
    FROM student_results
    WHERE student_id IS NOT NULL AND exam_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, exam_date ORDER BY uploaded_at DESC, record_id DESC) = 1
), resitters AS (
    SELECT student_id, min(exam_date) AS first_day, max(exam_date) AS last_day
    FROM sittings
    GROUP BY student_id
    HAVING count(*) > 1
), scores AS (
    SELECT
        b.test_preparation_course AS course,
        unnest(['math', 'reading', 'writing']) AS subject,
        unnest([a.math_score, a.reading_score, a.writing_score]) AS first_score,
        unnest([b.math_score, b.reading_score, b.writing_score]) AS last_score
    FROM resitters r
    JOIN sittings a ON a.student_id = r.student_id AND a.exam_date = r.first_day
    JOIN sittings b ON b.student_id = r.student_id AND b.exam_date = r.last_day
)
SELECT
    nullif(lower(trim(translate(course, chr(160) || chr(8217), ' '''), ' ')), '') AS test_preparation_course,
    subject,
    count(*) AS student_count,
    count(*) FILTER (last_score > first_score) AS improved_count,
    avg(first_score) AS mean_first,
    avg(last_score - first_score) AS mean_change
FROM scores
WHERE first_score BETWEEN 0 AND 100 AND last_score BETWEEN 0 AND 100
GROUP BY ALL
