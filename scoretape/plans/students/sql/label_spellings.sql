SELECT
    column_name,
    spelling,
    nullif(lower(trim(translate(spelling, chr(160) || chr(8217), ' '''), ' ')), '') AS tidied,
    count(*) AS row_count
FROM student_results
UNPIVOT (spelling FOR column_name IN (gender, lunch, parental_level_of_education, test_preparation_course))
GROUP BY column_name, spelling
HAVING tidied IS DISTINCT FROM spelling
