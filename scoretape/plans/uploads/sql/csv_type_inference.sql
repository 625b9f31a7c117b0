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
), headers AS (
    SELECT file_id, generate_subscripts(lines[1], 1)::INTEGER AS column_no, unnest(lines[1]) AS raw_name FROM files
), cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS column_no, nullif(unnest(cells), '') AS cell
    FROM (SELECT file_id, unnest(lines[2:]) AS cells FROM files)
)
SELECT
    file_id,
    headers.column_no,
    replace(raw_name, ' ', '_') AS column_name,
    count(cell) AS filled_cells,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INTEGER)) THEN 'int'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM headers LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, headers.column_no, raw_name
