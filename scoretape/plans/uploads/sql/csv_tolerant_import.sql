WITH files AS (
    SELECT file_id, list_transform(
        list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        )
    ) AS lines,
    list_transform(lines[1], lambda name: regexp_replace(trim(lower(name), chr(9)), '[ \t,;=(){}]', '_', 'g')) AS names
    FROM student_csv_files
), data_lines AS (
    SELECT file_id, names, generate_subscripts(lines[2:], 1) AS line_no, unnest(lines[2:]) AS cells
    FROM files
    WHERE NOT list_contains(names, '') AND list_unique(names) = len(names)
), filled AS (
    FROM (
        SELECT file_id, line_no, unnest(names) AS column_name, unnest(cells[:len(names)]) AS cell,
            ['short', 'full', 'long'][sign(len(cells) - len(names)) + 2] AS line_shape
        FROM data_lines
    )
    WHERE cell <> ''
), types AS (
    SELECT column_name, CASE count(*)
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INTEGER)) THEN 'int'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS column_type
    FROM filled
    GROUP BY column_name
)
SELECT
    file_id, line_no, column_name, line_shape, column_type,
    CASE WHEN column_type = 'string' THEN cell END AS text_value,
    CASE WHEN column_type <> 'string' THEN cell::DOUBLE END AS number_value
FROM filled JOIN types USING (column_name)
