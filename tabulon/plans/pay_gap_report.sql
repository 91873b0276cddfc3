WITH records AS (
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
), paid AS (
    SELECT deptid, lower(trim(sexo)) AS sex, CAST(trim(salario) AS DOUBLE) AS salary FROM records
    WHERE regexp_full_match(trim(salario), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND lower(trim(sexo)) IN ('female', 'male')
), medians AS (
    SELECT deptid, count(*) FILTER (sex = 'female') AS women, count(*) FILTER (sex = 'male') AS men,
           median(salary) FILTER (sex = 'female') AS median_women, median(salary) FILTER (sex = 'male') AS median_men
    FROM paid GROUP BY deptid
)
SELECT *, 1 - median_women / nullif(median_men, 0) AS gap FROM medians
