-- Means are rounded in whole numbers, so that halves go away from zero exactly.
WITH salaries AS (
    SELECT
        city,
        avg_salary_pln,
        sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
            / 10 AS Avg_Math_Score,
        sign(sum(reading_score)) * ((20 * abs(sum(reading_score)) + count(reading_score)) // (2 * count(reading_score)))
            / 10 AS Avg_Reading_Score
    FROM student_results JOIN parent_demographics USING (parental_level_of_education)
    GROUP BY city, avg_salary_pln
), regions AS (
    SELECT
        voivodeship,
        city,
        sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
            / 10 AS Avg_Math_Score,
        round(avg(avg_salary_pln)) AS Avg_Salary_PLN,
        count(math_score) AS Student_Count
    FROM student_results JOIN parent_demographics USING (parental_level_of_education)
    GROUP BY voivodeship, city
)
SELECT
    'education_counts' AS summary,
    parental_level_of_education AS key_1,
    NULL::VARCHAR AS key_2,
    'count' AS measure,
    count(*)::DOUBLE AS amount
FROM student_results
GROUP BY parental_level_of_education
UNION ALL
SELECT 'math_totals', parental_level_of_education, gender, 'Total_Math', sum(math_score)
FROM student_results
GROUP BY parental_level_of_education, gender
UNION ALL
SELECT
    'salary_vs_scores', city, avg_salary_pln::VARCHAR,
    unnest(['Avg_Math_Score', 'Avg_Reading_Score']), unnest([Avg_Math_Score, Avg_Reading_Score])
FROM salaries
UNION ALL
SELECT
    'regional_report', voivodeship, city,
    unnest(['Avg_Math_Score', 'Avg_Salary_PLN', 'Student_Count']),
    unnest([Avg_Math_Score, Avg_Salary_PLN, Student_Count])
FROM regions
