SELECT parental_level_of_education, city, avg_salary_pln, math_score, reading_score
FROM student_results JOIN parent_demographics USING (parental_level_of_education)
