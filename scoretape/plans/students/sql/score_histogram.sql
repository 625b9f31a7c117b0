WITH scores AS (
    SELECT
        *,
        unnest(['math', 'reading', 'writing']) AS subject,
        unnest([math_score, reading_score, writing_score]) AS score
    FROM student_results
)
SELECT
    subject,
    gender,
    least(score // 10 * 10, 90) AS band_start,
    count(*) AS score_count,
    count(*) / sum(count(*)) OVER (PARTITION BY subject, gender) AS share
FROM scores
WHERE score BETWEEN 0 AND 100
GROUP BY subject, gender, band_start
