WITH fuel_records AS (
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, line FROM fuel_lines WHERE NOT contains(line, 'CYLINDERS')
    ), cleaned AS (
        SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM lines
    ), split AS (
        SELECT file_name, line_no, line, string_split(line, ',') AS f FROM cleaned
    ), parsed AS (
        SELECT file_name, line_no, line, len(f) AS nf,
               CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[1]) AS DOUBLE) END AS mpg,
               CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[2]) AS DOUBLE) END AS cylinders,
               CASE WHEN contains(f[4], '?') THEN 80.0 ELSE CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[4]) AS DOUBLE) END END AS hp,
               CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[6]) AS DOUBLE) END AS acceleration,
               CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[7]) AS DOUBLE) END AS model_year
        FROM split
    ), checked AS (
        SELECT *, coalesce(nf >= 7 AND mpg IS NOT NULL AND cylinders IS NOT NULL AND hp IS NOT NULL
                           AND acceleration IS NOT NULL AND model_year IS NOT NULL, false) AS ok
        FROM parsed
    ), records AS (
        SELECT file_name, line_no, mpg, cylinders, hp, acceleration, model_year FROM checked WHERE ok
    )
    SELECT * FROM records
), fuel_rows AS (
    SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM fuel_lines
), fuel_files AS (
    SELECT 'fuel' AS data_set, r.file_name, count(*) AS lines, count(*) FILTER (contains(r.line, 'CYLINDERS')) AS headers, count(k.file_name) AS records
    FROM fuel_rows r LEFT JOIN fuel_records k ON k.file_name = r.file_name AND k.line_no = r.line_no GROUP BY r.file_name
), car_records AS (
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM car_lines
    ), heads AS (
        SELECT DISTINCT file_name, line AS header FROM lines WHERE line_no = 1
    ), data AS (
        SELECT l.* FROM lines l
        WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.file_name = l.file_name AND h.header = l.line)
    ), split AS (
        SELECT file_name, line_no, line, string_split(line, ',') AS f FROM data
    ), parsed AS (
        SELECT file_name, line_no, line, len(f) AS nf,
               CASE WHEN contains(f[4], 'two') THEN 0.0 ELSE 1.0 END AS doors,
               CASE WHEN contains(f[5], 'sedan') THEN 0.0 ELSE 1.0 END AS body,
               CASE WHEN regexp_full_match(trim(f[8]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[8]) AS DOUBLE) END AS hp,
               CASE WHEN regexp_full_match(trim(f[9]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[9]) AS DOUBLE) END AS rpm,
               CASE WHEN regexp_full_match(trim(f[10]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[10]) AS DOUBLE) END AS mpg
        FROM split
    ), checked AS (
        SELECT *, coalesce(nf >= 10 AND hp IS NOT NULL AND rpm IS NOT NULL AND mpg IS NOT NULL, false) AS ok
        FROM parsed
    ), records AS (
        SELECT file_name, line_no, doors, body, hp, rpm, mpg FROM checked WHERE ok
    )
    SELECT * FROM records
), car_rows AS (
    SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM car_lines
), car_files AS (
    SELECT 'car' AS data_set, r.file_name, count(*) AS lines, count(*) FILTER (h.line IS NOT NULL) AS headers, count(k.file_name) AS records
    FROM car_rows r LEFT JOIN car_records k ON k.file_name = r.file_name AND k.line_no = r.line_no
    LEFT JOIN car_rows h ON h.line_no = 1 AND h.file_name = r.file_name AND h.line = r.line GROUP BY r.file_name
), flower_records AS (
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, line FROM flower_lines WHERE NOT contains(line, 'Sepal')
    ), cleaned AS (
        SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM lines
    ), split AS (
        SELECT file_name, line_no, line, string_split(line, ',') AS f FROM cleaned
    ), parsed AS (
        SELECT file_name, line_no, line, len(f) AS nf,
               CASE WHEN f[5] <> '' THEN f[5] END AS species,
               CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[1]) AS DOUBLE) END AS sepal_length,
               CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[2]) AS DOUBLE) END AS sepal_width,
               CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[3]) AS DOUBLE) END AS petal_length,
               CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[4]) AS DOUBLE) END AS petal_width
        FROM split
    ), checked AS (
        SELECT *, coalesce(nf >= 5 AND species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
                           AND petal_length IS NOT NULL AND petal_width IS NOT NULL, false) AS ok
        FROM parsed
    ), records AS (
        SELECT file_name, line_no, species, sepal_length, sepal_width, petal_length, petal_width FROM checked WHERE ok
    ), counts AS (
        SELECT species, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY species
    ), labels AS (
        SELECT species, n, CAST(row_number() OVER (ORDER BY n DESC, species) - 1 AS DOUBLE) AS indexed FROM counts
    ), indexed AS (
        SELECT r.*, l.indexed FROM records r JOIN labels l USING (species)
    )
    SELECT * FROM records
), flower_rows AS (
    SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM flower_lines
), flower_files AS (
    SELECT 'flower' AS data_set, r.file_name, count(*) AS lines, count(*) FILTER (contains(r.line, 'Sepal')) AS headers, count(k.file_name) AS records
    FROM flower_rows r LEFT JOIN flower_records k ON k.file_name = r.file_name AND k.line_no = r.line_no GROUP BY r.file_name
), staff_records AS (
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, line FROM staff_lines
    ), trimmed AS (
        SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line,
               trim(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS t
        FROM lines
    ), quoted AS (
        SELECT file_name, line_no, line,
               CASE WHEN regexp_matches(t, '^[{]\s*''') THEN replace(t, '''', '"') ELSE t END AS js
        FROM trimmed
    ), checked AS (
        SELECT file_name, line_no, line, js,
               CASE WHEN json_valid(js) THEN json_type(js) = 'OBJECT' ELSE false END AS ok
        FROM quoted
    ), staff AS (
        SELECT file_name, line_no,
               CASE WHEN ok THEN json_extract_string(js, '$.deptid') END AS deptid,
               CASE WHEN ok THEN json_extract_string(js, '$.idade') END AS idade,
               CASE WHEN ok THEN json_extract_string(js, '$.nome') END AS nome,
               CASE WHEN ok THEN json_extract_string(js, '$.salario') END AS salario,
               CASE WHEN ok THEN json_extract_string(js, '$.sexo') END AS sexo
        FROM checked WHERE ok
    )
    SELECT file_name, line_no, deptid, idade, nome, salario, sexo FROM staff
), staff_rows AS (
    SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM staff_lines
), staff_files AS (
    SELECT 'staff' AS data_set, r.file_name, count(*) AS lines, count(*) FILTER (false) AS headers, count(k.file_name) AS records
    FROM staff_rows r LEFT JOIN staff_records k ON k.file_name = r.file_name AND k.line_no = r.line_no GROUP BY r.file_name
)
SELECT data_set, file_name, lines, headers, records, lines - headers - records AS rejected FROM (
    SELECT * FROM fuel_files UNION ALL SELECT * FROM car_files UNION ALL SELECT * FROM flower_files UNION ALL SELECT * FROM staff_files
)
