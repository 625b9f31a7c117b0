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
    SELECT file_id, names, unnest(lines[2:]) AS cells FROM files WHERE list_unique(names) = len(names)
)
SELECT
    file_id,
    try_cast(regexp_extract(cells[list_position(names, 'student_id')], '^[+-]?[0-9]+$') AS BIGINT) AS student_id,
    nullif(cells[list_position(names, 'gender')], '') AS gender,
    nullif(cells[list_position(names, 'lunch')], '') AS lunch,
    nullif(cells[list_position(names, 'parental_level_of_education')], '') AS parental_level_of_education,
    nullif(cells[list_position(names, 'test_preparation_course')], '') AS test_preparation_course,
    try_cast(regexp_extract(cells[list_position(names, 'math_score')], '^[+-]?[0-9]+$') AS INTEGER) AS math_score,
    try_cast(regexp_extract(cells[list_position(names, 'reading_score')], '^[+-]?[0-9]+$') AS INTEGER) AS reading_score,
    try_cast(regexp_extract(cells[list_position(names, 'writing_score')], '^[+-]?[0-9]+$') AS INTEGER) AS writing_score
FROM students
