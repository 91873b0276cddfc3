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
),
dept_quoted AS (
    SELECT rec_no,
           CASE WHEN regexp_matches(trim(json), '^[{]\s*''') THEN replace(trim(json), '''', '"') ELSE trim(json) END AS js
    FROM dept_json
), dept_checked AS (
    SELECT rec_no, js, CASE WHEN json_valid(js) THEN json_type(js) = 'OBJECT' ELSE false END AS ok
    FROM dept_quoted
), dept AS (
    SELECT rec_no,
           CASE WHEN ok THEN json_extract_string(js, '$.id') END AS id,
           CASE WHEN ok THEN json_extract_string(js, '$.nome') END AS nome
    FROM dept_checked WHERE ok
)
SELECT s.deptid, avg(CASE WHEN regexp_full_match(trim(s.salario), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(s.salario) AS DOUBLE) END) AS avg_salary, max(s.idade) AS max_age
FROM staff s JOIN dept d ON s.deptid = d.id
WHERE CASE WHEN regexp_full_match(trim(s.idade), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(s.idade) AS DOUBLE) END > 30
GROUP BY s.deptid
