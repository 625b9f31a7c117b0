WITH bests AS (
    SELECT school_id, student_id, max(math_score + reading_score + writing_score) AS best_total
    FROM student_results
    WHERE school_id IS NOT NULL AND student_id IS NOT NULL
        AND math_score BETWEEN 0 AND 100 AND reading_score BETWEEN 0 AND 100 AND writing_score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT
    school_id,
    (row_number() OVER (PARTITION BY school_id ORDER BY best_total DESC, student_id))::INTEGER AS place,
    student_id,
    best_total
FROM bests
QUALIFY place <= 10
