-- Means are rounded in whole numbers, so that halves go away from zero exactly.
SELECT
    voivodeship,
    city,
    sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
        / 10 AS Avg_Math_Score,
    round(avg(avg_salary_pln)) AS Avg_Salary_PLN,
    count(math_score) AS Student_Count
FROM student_results JOIN parent_demographics USING (parental_level_of_education)
GROUP BY voivodeship, city
ORDER BY Avg_Math_Score DESC NULLS LAST, voivodeship, city
