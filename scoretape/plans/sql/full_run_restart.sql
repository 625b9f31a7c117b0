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
), usable AS MATERIALIZED (
    SELECT *
    FROM market_responses SEMI JOIN watchlist USING (ticker)
    WHERE CASE WHEN http_status = 200 AND json_valid(payload) THEN json_type(payload) = 'ARRAY' END
), elements AS (
    SELECT ticker, fetched_at, response_id, generate_subscripts(bars, 1) AS position, unnest(bars) AS bar
    FROM (SELECT *, json_extract(payload, '$[*]') AS bars FROM usable)
), bars AS (
    SELECT
        left(bar ->> 'Date', 10) AS Date,
        CASE WHEN json_type(bar, 'Open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Open')::DOUBLE END AS Open,
        CASE WHEN json_type(bar, 'High') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'High')::DOUBLE END AS High,
        CASE WHEN json_type(bar, 'Low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Low')::DOUBLE END AS Low,
        CASE WHEN json_type(bar, 'Close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Close')::DOUBLE END
            AS Close,
        CASE WHEN json_type(bar, 'Adj Close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (bar ->> 'Adj Close')::DOUBLE END
            AS Adj_Close,
        try_cast(regexp_extract((bar -> 'Volume')::VARCHAR, '^[+-]?[0-9]+$') AS BIGINT) AS Volume,
        ticker AS Ticker, fetched_at, response_id, position
    FROM elements
), market AS (
    SELECT * EXCLUDE (fetched_at, response_id, position)
    FROM bars
    WHERE Date IN (
        SELECT strftime(day, '%Y-%m-%d') FROM range(DATE '2024-01-01', DATE '2024-06-17', INTERVAL 1 DAY) t(day)
    ) AND coalesce(Open, High, Low, Close, Adj_Close, Volume) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT 'students' AS table_name, count(*) AS row_count FROM students
UNION ALL
SELECT 'global_market_data', count(*) FROM market HAVING count(*) > 0
