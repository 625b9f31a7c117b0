SELECT parental_level_of_education, count(*) AS count
FROM student_results
GROUP BY ALL
ORDER BY count DESC, parental_level_of_education NULLS FIRST
