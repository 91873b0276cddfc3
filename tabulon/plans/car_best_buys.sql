WITH priced AS (
    SELECT * FROM (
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
            SELECT file_name, line_no, line, len(f) AS nf, f[1] AS make,
                   CASE WHEN regexp_full_match(trim(f[12]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(f[12]) AS DOUBLE) END AS price,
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
            SELECT file_name, line_no, make, doors, body, hp, mpg, price FROM checked WHERE ok
        )
        SELECT * FROM records
    ) WHERE price IS NOT NULL
)
SELECT * FROM priced c WHERE NOT EXISTS (
    SELECT 1 FROM priced o
    WHERE o.doors = c.doors AND o.body = c.body AND o.price <= c.price AND o.hp >= c.hp AND o.mpg >= c.mpg
      AND (o.price < c.price OR o.hp > c.hp OR o.mpg > c.mpg)
)
