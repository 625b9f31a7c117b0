WITH scores AS (
    SELECT
        *,
        unnest(['math', 'reading', 'writing']) AS subject,
        unnest([math_score, reading_score, writing_score]) AS score
    FROM student_results
)
SELECT
    parental_level_of_education,
    subject,
    count(*) AS score_count,
    min(score) AS lowest,
    quantile_cont(score, 0.25) AS q1,
    quantile_cont(score, 0.5) AS median,
    quantile_cont(score, 0.75) AS q3,
    max(score) AS highest
FROM scores
WHERE score BETWEEN 0 AND 100
GROUP BY ALL
