WITH names AS (
    SELECT unnest([
        'gender', 'lunch', 'parental_level_of_education', 'test_preparation_course',
        'math_score', 'reading_score', 'writing_score'
    ]) AS column_name
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM student_results) ON COLUMNS(*) INTO NAME column_name VALUE cell
), frequencies AS (
    SELECT
        column_name, cell, count(*) AS uses,
        CASE WHEN column_name LIKE '%score' THEN try_cast(cell AS BIGINT) ELSE length(cell) END AS extent
    FROM cells SEMI JOIN names USING (column_name)
    GROUP BY column_name, cell
)
SELECT
    column_name,
    coalesce(sum(uses), 0)::BIGINT AS filled_count,
    (SELECT count(*) FROM student_results) - filled_count AS null_count,
    count(cell) AS distinct_count,
    min(extent) AS smallest,
    max(extent) AS largest,
    first(cell ORDER BY uses DESC, cell) AS top_value,
    max(uses) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
