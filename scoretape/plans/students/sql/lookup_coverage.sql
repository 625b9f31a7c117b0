SELECT
    parental_level_of_education,
    CASE WHEN city IS NULL THEN 'lost' WHEN count(record_id) = 0 THEN 'unused' ELSE 'matched' END AS status,
    city,
    count(record_id) AS student_rows
FROM student_results FULL JOIN parent_demographics USING (parental_level_of_education)
GROUP BY parental_level_of_education, city
