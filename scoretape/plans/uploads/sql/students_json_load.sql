WITH lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS lines FROM student_json_files)
), objects AS MATERIALIZED (
    SELECT * FROM lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), members AS (
    SELECT file_id, line_no, member.key, member.type, member.value::VARCHAR AS written, member.value ->> '$' AS text
    FROM objects, json_each(line) AS member
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, member.key ORDER BY member.id DESC) = 1
)
SELECT
    max(try_cast(regexp_extract(written, '^[+-]?[0-9]+$') AS BIGINT)) FILTER (key = 'student id') AS student_id,
    max(text) FILTER (key = 'gender') AS gender,
    max(text) FILTER (key = 'lunch') AS lunch,
    max(text) FILTER (key = 'parental level of education') AS parental_level_of_education,
    max(text) FILTER (key = 'test preparation course') AS test_preparation_course,
    max(try_cast(regexp_extract(written, '^[+-]?[0-9]+$') AS INTEGER)) FILTER (key = 'math score') AS math_score,
    max(try_cast(regexp_extract(written, '^[+-]?[0-9]+$') AS INTEGER)) FILTER (key = 'reading score') AS reading_score,
    max(try_cast(regexp_extract(written, '^[+-]?[0-9]+$') AS INTEGER)) FILTER (key = 'writing score') AS writing_score
FROM objects LEFT JOIN members USING (file_id, line_no)
GROUP BY file_id, line_no
