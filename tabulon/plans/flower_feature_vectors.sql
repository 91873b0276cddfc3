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
SELECT file_name, line_no, indexed AS label, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM indexed
