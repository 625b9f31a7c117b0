WITH scores AS (
    SELECT
        *,
        unnest(['math', 'reading', 'writing']) AS subject,
        unnest([math_score, reading_score, writing_score]) AS score
    FROM student_results
), sides AS (
    SELECT
        parental_level_of_education AS level, subject, test_preparation_course AS course,
        count(*) AS n, avg(score) AS mean, var_samp(score) AS variance
    FROM scores
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT
    a.level AS parental_level_of_education,
    a.subject,
    a.n AS n_finished,
    b.n AS n_none,
    a.mean AS mean_finished,
    b.mean AS mean_none,
    a.mean - b.mean AS gain,
    sqrt(a.variance / a.n + b.variance / b.n) AS std_error
FROM sides a JOIN sides b ON a.level IS NOT DISTINCT FROM b.level AND a.subject = b.subject
WHERE a.course = 'finished' AND b.course = 'none'
