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
), cells AS (
    SELECT file_id, generate_subscripts(lines[1], 1)::INTEGER AS column_no, unnest(lines[1]) AS raw_name FROM files
), cleaned AS (
    SELECT
        *,
        trim(replace(raw_name, ' ', '_'), chr(9)) AS clean_name,
        regexp_replace(clean_name, '[\t,;=(){}]', '_', 'g') AS safe_name
    FROM cells
)
SELECT *, count(*) OVER (PARTITION BY file_id, lower(safe_name)) > 1 AS clashes
FROM cleaned
