WITH listed AS (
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
        SELECT file_name, line_no, line, len(f) AS nf, trim(f[1]) AS make,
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
        SELECT make, mpg FROM checked WHERE ok
    )
    SELECT * FROM records
), tested AS (
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, line FROM fuel_lines WHERE NOT contains(line, 'CYLINDERS')
    ), cleaned AS (
        SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM lines
    ), split AS (
        SELECT file_name, line_no, line, string_split(line, ',') AS f FROM cleaned
    ), parsed AS (
        SELECT file_name, line_no, line, len(f) AS nf, string_split(ltrim(f[8]), ' ')[1] AS make,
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
        SELECT make, mpg FROM checked WHERE ok
    )
    SELECT * FROM records
)
SELECT make, count(listed) AS cars, avg(listed) AS listed_mpg, count(tested) AS tests, avg(tested) AS tested_mpg
FROM (SELECT make, mpg AS listed, NULL AS tested FROM listed UNION ALL SELECT make, NULL, mpg FROM tested)
WHERE make <> '' GROUP BY make
