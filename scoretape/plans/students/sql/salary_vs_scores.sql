-- Means are rounded in whole numbers, so that halves go away from zero exactly.
SELECT
    city,
    avg_salary_pln,
    sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
        / 10 AS Avg_Math_Score,
    sign(sum(reading_score)) * ((20 * abs(sum(reading_score)) + count(reading_score)) // (2 * count(reading_score)))
        / 10 AS Avg_Reading_Score
FROM student_results JOIN parent_demographics USING (parental_level_of_education)
GROUP BY city, avg_salary_pln
ORDER BY avg_salary_pln, city
