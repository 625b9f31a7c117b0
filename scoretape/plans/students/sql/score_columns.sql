SELECT gender, lunch, parental_level_of_education, test_preparation_course, math_score, reading_score, writing_score
FROM student_results
