-- Means are rounded in whole numbers, so that halves go away from zero exactly.
SELECT
    grouping(gender, lunch, parental_level_of_education, test_preparation_course)::INTEGER AS rolled_up,
    gender, lunch, parental_level_of_education, test_preparation_course,
    count(*) AS row_count,
    sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
        / 10 AS avg_math,
    sign(sum(reading_score)) * ((20 * abs(sum(reading_score)) + count(reading_score)) // (2 * count(reading_score)))
        / 10 AS avg_reading,
    sign(sum(writing_score)) * ((20 * abs(sum(writing_score)) + count(writing_score)) // (2 * count(writing_score)))
        / 10 AS avg_writing
FROM student_results
GROUP BY CUBE (gender, lunch, parental_level_of_education, test_preparation_course)
HAVING count(*) > 0
