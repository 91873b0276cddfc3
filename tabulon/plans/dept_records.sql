WITH dept_quoted AS (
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
SELECT rec_no, id, nome FROM dept
