SELECT CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT file_name, line_no FROM fuel_lines WHERE NOT contains(line, 'CYLINDERS')) t
