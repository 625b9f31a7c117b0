SELECT
    date_trunc('week', exam_date)::DATE AS week_start,
    count(*) AS result_count,
    count(*) FILTER (uploaded_at::DATE - exam_date > 14) AS late_count,
    avg(math_score) FILTER (math_score BETWEEN 0 AND 100) AS avg_math
FROM (SELECT DISTINCT * FROM student_results)
WHERE exam_date IS NOT NULL
GROUP BY week_start
