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
SELECT file_name, line_no, mpg AS label, [cylinders, hp, acceleration, model_year] AS features FROM records
