WITH records AS (
    SELECT DISTINCT record_id, school_id, uploaded_at::DATE - exam_date AS delay
    FROM student_results
    WHERE school_id IS NOT NULL AND exam_date IS NOT NULL
)
SELECT
    school_id,
    count(*) AS result_count,
    count(*) FILTER (delay > 14) AS late_count,
    quantile_cont(delay, 0.5) AS median_days,
    quantile_cont(delay, 0.9) AS p90_days,
    max(delay)::INTEGER AS longest_days
FROM records
GROUP BY school_id
