SELECT parental_level_of_education, gender, sum(math_score)::BIGINT AS Total_Math
FROM student_results
GROUP BY ALL
ORDER BY parental_level_of_education DESC NULLS LAST, Total_Math DESC NULLS LAST, gender NULLS FIRST
