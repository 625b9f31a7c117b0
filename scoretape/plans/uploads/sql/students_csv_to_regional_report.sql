-- Means are rounded in whole numbers, so that halves go away from zero exactly.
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
), scores AS (
    SELECT
        cells[4] AS parental_level_of_education,
        try_cast(regexp_extract(cells[6], '^[+-]?[0-9]+$') AS INTEGER) AS math_score
    FROM students
), lookup (parental_level_of_education, city, voivodeship, avg_salary_pln) AS (
    VALUES
        ('master''s degree', 'Kraków', 'Małopolskie', 11500),
        ('bachelor''s degree', 'Warsaw', 'Mazowieckie', 10200),
        ('associate''s degree', 'Wrocław', 'Dolnośląskie', 8800),
        ('some college', 'Gdańsk', 'Pomorskie', 7900),
        ('high school', 'Poznań', 'Wielkopolskie', 6400),
        ('some high school', 'Łódź', 'Łódzkie', 5200)
)
SELECT
    voivodeship,
    city,
    sign(sum(math_score)) * ((20 * abs(sum(math_score)) + count(math_score)) // (2 * count(math_score)))
        / 10 AS Avg_Math_Score,
    round(avg(avg_salary_pln)) AS Avg_Salary_PLN,
    count(math_score) AS Student_Count
FROM scores JOIN lookup USING (parental_level_of_education)
GROUP BY voivodeship, city
ORDER BY Avg_Math_Score DESC NULLS LAST, voivodeship, city
