WITH records AS (
    SELECT DISTINCT record_id, school_id, math_score FROM student_results WHERE math_score BETWEEN 0 AND 100
)
SELECT
    *,
    100 * (rank() OVER (ORDER BY math_score) - 1 + count(*) OVER (PARTITION BY math_score) / 2)
        / count(*) OVER () AS overall_percentile,
    CASE WHEN school_id IS NOT NULL THEN
        100 * (
            rank() OVER (PARTITION BY school_id ORDER BY math_score) - 1
            + count(*) OVER (PARTITION BY school_id, math_score) / 2
        ) / count(*) OVER (PARTITION BY school_id)
    END AS school_percentile
FROM records
