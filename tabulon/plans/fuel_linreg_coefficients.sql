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
), moments AS (
    SELECT avg(mpg) AS my,
           avg(cylinders) AS m1,
           avg(hp) AS m2,
           avg(acceleration) AS m3,
           avg(model_year) AS m4,
           covar_pop(cylinders, cylinders) AS a11,
           covar_pop(cylinders, hp) AS a12,
           covar_pop(cylinders, acceleration) AS a13,
           covar_pop(cylinders, model_year) AS a14,
           covar_pop(hp, cylinders) AS a21,
           covar_pop(hp, hp) AS a22,
           covar_pop(hp, acceleration) AS a23,
           covar_pop(hp, model_year) AS a24,
           covar_pop(acceleration, cylinders) AS a31,
           covar_pop(acceleration, hp) AS a32,
           covar_pop(acceleration, acceleration) AS a33,
           covar_pop(acceleration, model_year) AS a34,
           covar_pop(model_year, cylinders) AS a41,
           covar_pop(model_year, hp) AS a42,
           covar_pop(model_year, acceleration) AS a43,
           covar_pop(model_year, model_year) AS a44,
           covar_pop(cylinders, mpg) AS b1,
           covar_pop(hp, mpg) AS b2,
           covar_pop(acceleration, mpg) AS b3,
           covar_pop(model_year, mpg) AS b4
    FROM records
), g0 AS (
    SELECT 1 AS r, a11 AS c1, a12 AS c2, a13 AS c3, a14 AS c4, b1 AS b FROM moments
    UNION ALL
    SELECT 2 AS r, a21 AS c1, a22 AS c2, a23 AS c3, a24 AS c4, b2 AS b FROM moments
    UNION ALL
    SELECT 3 AS r, a31 AS c1, a32 AS c2, a33 AS c3, a34 AS c4, b3 AS b FROM moments
    UNION ALL
    SELECT 4 AS r, a41 AS c1, a42 AS c2, a43 AS c3, a44 AS c4, b4 AS b FROM moments
), p1 AS (
    SELECT c1 / c1 AS c1, c2 / c1 AS c2, c3 / c1 AS c3, c4 / c1 AS c4, b / c1 AS b FROM g0 WHERE r = 1
), g1 AS (
    SELECT g.r,
           CASE WHEN g.r = 1 THEN p.c1 ELSE g.c1 - g.c1 * p.c1 END AS c1,
           CASE WHEN g.r = 1 THEN p.c2 ELSE g.c2 - g.c1 * p.c2 END AS c2,
           CASE WHEN g.r = 1 THEN p.c3 ELSE g.c3 - g.c1 * p.c3 END AS c3,
           CASE WHEN g.r = 1 THEN p.c4 ELSE g.c4 - g.c1 * p.c4 END AS c4,
           CASE WHEN g.r = 1 THEN p.b ELSE g.b - g.c1 * p.b END AS b
    FROM g0 g CROSS JOIN p1 p
),
p2 AS (
    SELECT c1 / c2 AS c1, c2 / c2 AS c2, c3 / c2 AS c3, c4 / c2 AS c4, b / c2 AS b FROM g1 WHERE r = 2
), g2 AS (
    SELECT g.r,
           CASE WHEN g.r = 2 THEN p.c1 ELSE g.c1 - g.c2 * p.c1 END AS c1,
           CASE WHEN g.r = 2 THEN p.c2 ELSE g.c2 - g.c2 * p.c2 END AS c2,
           CASE WHEN g.r = 2 THEN p.c3 ELSE g.c3 - g.c2 * p.c3 END AS c3,
           CASE WHEN g.r = 2 THEN p.c4 ELSE g.c4 - g.c2 * p.c4 END AS c4,
           CASE WHEN g.r = 2 THEN p.b ELSE g.b - g.c2 * p.b END AS b
    FROM g1 g CROSS JOIN p2 p
),
p3 AS (
    SELECT c1 / c3 AS c1, c2 / c3 AS c2, c3 / c3 AS c3, c4 / c3 AS c4, b / c3 AS b FROM g2 WHERE r = 3
), g3 AS (
    SELECT g.r,
           CASE WHEN g.r = 3 THEN p.c1 ELSE g.c1 - g.c3 * p.c1 END AS c1,
           CASE WHEN g.r = 3 THEN p.c2 ELSE g.c2 - g.c3 * p.c2 END AS c2,
           CASE WHEN g.r = 3 THEN p.c3 ELSE g.c3 - g.c3 * p.c3 END AS c3,
           CASE WHEN g.r = 3 THEN p.c4 ELSE g.c4 - g.c3 * p.c4 END AS c4,
           CASE WHEN g.r = 3 THEN p.b ELSE g.b - g.c3 * p.b END AS b
    FROM g2 g CROSS JOIN p3 p
),
p4 AS (
    SELECT c1 / c4 AS c1, c2 / c4 AS c2, c3 / c4 AS c3, c4 / c4 AS c4, b / c4 AS b FROM g3 WHERE r = 4
), g4 AS (
    SELECT g.r,
           CASE WHEN g.r = 4 THEN p.c1 ELSE g.c1 - g.c4 * p.c1 END AS c1,
           CASE WHEN g.r = 4 THEN p.c2 ELSE g.c2 - g.c4 * p.c2 END AS c2,
           CASE WHEN g.r = 4 THEN p.c3 ELSE g.c3 - g.c4 * p.c3 END AS c3,
           CASE WHEN g.r = 4 THEN p.c4 ELSE g.c4 - g.c4 * p.c4 END AS c4,
           CASE WHEN g.r = 4 THEN p.b ELSE g.b - g.c4 * p.b END AS b
    FROM g3 g CROSS JOIN p4 p
), slopes AS (
    SELECT max(CASE WHEN r = 1 THEN b END) AS w1, max(CASE WHEN r = 2 THEN b END) AS w2, max(CASE WHEN r = 3 THEN b END) AS w3, max(CASE WHEN r = 4 THEN b END) AS w4 FROM g4
), fit AS (
    SELECT m.my - (s.w1 * m.m1 + s.w2 * m.m2 + s.w3 * m.m3 + s.w4 * m.m4) AS intercept,
           s.w1, s.w2, s.w3, s.w4
    FROM moments m CROSS JOIN slopes s
)
SELECT 'intercept' AS term, intercept AS coefficient FROM fit
UNION ALL
SELECT 'cylinders', w1 FROM fit
UNION ALL
SELECT 'hp', w2 FROM fit
UNION ALL
SELECT 'acceleration', w3 FROM fit
UNION ALL
SELECT 'model_year', w4 FROM fit
