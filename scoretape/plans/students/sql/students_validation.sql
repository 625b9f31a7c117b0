WITH tidied AS (
    SELECT DISTINCT
        record_id,
        student_id,
        nullif(lower(trim(translate(
            COLUMNS('gender|lunch|parental_level_of_education|test_preparation_course'), chr(160) || chr(8217), ' '''
        ), ' ')), ''),
        math_score,
        reading_score,
        writing_score
    FROM student_results
)
SELECT *, concat_ws(
    ',',
    CASE WHEN student_id IS NULL THEN 'no_student' END,
    CASE WHEN NOT EXISTS (
        FROM parent_demographics known WHERE known.parental_level_of_education = tidied.parental_level_of_education
    ) THEN 'unknown_level' END,
    CASE WHEN math_score IS NULL OR reading_score IS NULL OR writing_score IS NULL THEN 'missing_score' END,
    CASE
        WHEN least(math_score, reading_score, writing_score) < 0 THEN 'score_range'
        WHEN greatest(math_score, reading_score, writing_score) > 100 THEN 'score_range'
    END
) AS problems
FROM tidied
