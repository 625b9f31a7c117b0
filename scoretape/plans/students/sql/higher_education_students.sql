SELECT *
FROM student_results
WHERE parental_level_of_education IN ('bachelor''s degree', 'master''s degree')
