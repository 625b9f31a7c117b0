WITH files AS (
    SELECT *, list_transform(
        list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        )
    ) AS lines,
    list_transform(lines[1], lambda name: lower(replace(name, ' ', '_'))) AS names
    FROM student_csv_files
), students AS (
    SELECT file_id, unnest(lines[2:]) AS cells
    FROM files
    WHERE names = ['student_id', 'gender', 'lunch', 'parental_level_of_education', 'test_preparation_course',
                   'math_score', 'reading_score', 'writing_score']
)
SELECT
    try_cast(regexp_extract(cells[1], '^[+-]?[0-9]+$') AS BIGINT) AS student_id,
    nullif(cells[2], '') AS gender,
    nullif(cells[3], '') AS lunch,
    nullif(cells[4], '') AS parental_level_of_education,
    nullif(cells[5], '') AS test_preparation_course,
    try_cast(regexp_extract(cells[6], '^[+-]?[0-9]+$') AS INTEGER) AS math_score,
    try_cast(regexp_extract(cells[7], '^[+-]?[0-9]+$') AS INTEGER) AS reading_score,
    try_cast(regexp_extract(cells[8], '^[+-]?[0-9]+$') AS INTEGER) AS writing_score
FROM students
