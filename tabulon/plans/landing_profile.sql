WITH headers AS (
    SELECT 'fuel' AS data_set, unnest(string_split('MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME', ',')) AS name, unnest(range(1, 9)) AS at UNION ALL
    SELECT 'car' AS data_set, unnest(string_split('MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE', ',')) AS name, unnest(range(1, 13)) AS at UNION ALL
    SELECT 'flower' AS data_set, unnest(string_split('SepalLength,SepalWidth,PetalLength,PetalWidth,Species', ',')) AS name, unnest(range(1, 6)) AS at UNION ALL
    SELECT 'staff' AS data_set, unnest(string_split('deptid,idade,nome,salario,sexo', ',')) AS name, unnest(range(1, 6)) AS at
), fuel_values AS (
    SELECT 'fuel' AS data_set, h.name AS field, string_split(l.line, ',')[h.at] AS value
    FROM (SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM fuel_lines) l, headers h
    WHERE h.data_set = 'fuel' AND regexp_matches(l.line, '\S') AND upper(l.line) != upper('MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME')
), car_values AS (
    SELECT 'car' AS data_set, h.name AS field, string_split(l.line, ',')[h.at] AS value
    FROM (SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM car_lines) l, headers h
    WHERE h.data_set = 'car' AND regexp_matches(l.line, '\S') AND upper(l.line) != upper('MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE')
), flower_values AS (
    SELECT 'flower' AS data_set, h.name AS field, string_split(l.line, ',')[h.at] AS value
    FROM (SELECT DISTINCT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM flower_lines) l, headers h
    WHERE h.data_set = 'flower' AND regexp_matches(l.line, '\S') AND upper(l.line) != upper('SepalLength,SepalWidth,PetalLength,PetalWidth,Species')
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
), staff_values AS (
    SELECT 'staff' AS data_set, 'deptid' AS field, deptid AS value FROM staff_records UNION ALL
    SELECT 'staff' AS data_set, 'idade' AS field, idade AS value FROM staff_records UNION ALL
    SELECT 'staff' AS data_set, 'nome' AS field, nome AS value FROM staff_records UNION ALL
    SELECT 'staff' AS data_set, 'salario' AS field, salario AS value FROM staff_records UNION ALL
    SELECT 'staff' AS data_set, 'sexo' AS field, sexo AS value FROM staff_records
), found AS (
    SELECT data_set, field, value, CASE WHEN regexp_matches(value, '\S') THEN value END AS filled,
           CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS number
    FROM (FROM fuel_values UNION ALL FROM car_values UNION ALL FROM flower_values UNION ALL FROM staff_values)
), tops AS (
    SELECT data_set, field, filled, count(*) AS n FROM found WHERE filled IS NOT NULL GROUP BY data_set, field, filled
    QUALIFY row_number() OVER (PARTITION BY data_set, field ORDER BY n DESC, filled) = 1
)
SELECT h.data_set, h.name AS field, count(f.field) AS records, count(f.filled) AS filled, count(DISTINCT f.filled) AS different,
       count(f.number) AS numbers, min(f.number) AS low, max(f.number) AS high, any_value(t.filled) AS top, coalesce(any_value(t.n), 0) AS top_count
FROM headers h LEFT JOIN found f ON f.data_set = h.data_set AND f.field = h.name
LEFT JOIN tops t ON t.data_set = h.data_set AND t.field = h.name
GROUP BY h.data_set, h.name
