WITH variables (position, name) AS (
    VALUES (1, 'avg_salary_pln'), (2, 'math_score'), (3, 'reading_score'), (4, 'writing_score')
), joined AS (
    SELECT [avg_salary_pln] || list_transform(
        [math_score, reading_score, writing_score], lambda score: CASE WHEN score BETWEEN 0 AND 100 THEN score END
    ) AS amounts
    FROM student_results JOIN parent_demographics USING (parental_level_of_education)
), points AS (
    SELECT a.name AS x_name, b.name AS y_name, amounts[a.position] AS x, amounts[b.position] AS y
    FROM variables a JOIN variables b ON a.position < b.position LEFT JOIN joined ON true
)
SELECT
    x_name,
    y_name,
    count(x + y) AS pair_count,
    CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x + 0 * y) > 1 THEN regr_slope(y, x) END AS slope
FROM points
GROUP BY x_name, y_name
