SELECT *
FROM student_results
WHERE gender IN ('female', 'male') AND test_preparation_course = 'none' AND math_score > 80
