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
    key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        WHEN regexp_full_match(written, '-?[0-9]+') THEN 'integer'
        ELSE 'fraction'
    END AS kind,
    replace(key, ' ', '_') AS clean_name,
    count(*) AS line_count,
    count(DISTINCT file_id) AS file_count
FROM members
GROUP BY ALL
