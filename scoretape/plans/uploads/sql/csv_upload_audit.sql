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
), faults AS (
    SELECT
        file_id,
        count(*) AS data_lines,
        count(*) FILTER (len(cells) < len(names)) AS short_lines,
        count(*) FILTER (len(cells) > len(names)) AS long_lines,
        sum(len(list_filter(cells, lambda cell, i:
            names[i] IN ('math_score', 'reading_score', 'writing_score')
            AND cell <> ''
            AND try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INTEGER) IS NULL
        )))::BIGINT AS bad_scores
    FROM (SELECT file_id, names, unnest(lines[2:]) AS cells FROM files)
    GROUP BY file_id
)
SELECT
    file_id,
    school_id,
    coalesce(len(names), 0)::INTEGER AS header_cells,
    coalesce(data_lines, 0) AS data_lines,
    coalesce(short_lines, 0) AS short_lines,
    coalesce(long_lines, 0) AS long_lines,
    coalesce(bad_scores, 0) AS bad_scores,
    CASE WHEN len(lines) > 1 THEN
        nullif(first_value(file_id) OVER (PARTITION BY file_text ORDER BY uploaded_at, file_id), file_id)
    END AS copy_of
FROM files LEFT JOIN faults USING (file_id)
