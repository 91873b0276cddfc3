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
    SELECT file_name, line_no, line, len(f) AS nf,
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
    SELECT file_name, line_no, doors, body, hp, rpm, mpg FROM checked WHERE ok
), stats AS (
    SELECT avg(doors) AS m_doors, stddev_samp(doors) AS s_doors, avg(body) AS m_body, stddev_samp(body) AS s_body, avg(hp) AS m_hp, stddev_samp(hp) AS s_hp, avg(rpm) AS m_rpm, stddev_samp(rpm) AS s_rpm, avg(mpg) AS m_mpg, stddev_samp(mpg) AS s_mpg FROM records
)
SELECT r.file_name, r.line_no,
       CASE WHEN s.s_doors = 0 THEN CAST('NaN' AS DOUBLE) ELSE (r.doors - s.m_doors) / s.s_doors END AS doors,
       CASE WHEN s.s_body = 0 THEN CAST('NaN' AS DOUBLE) ELSE (r.body - s.m_body) / s.s_body END AS body,
       CASE WHEN s.s_hp = 0 THEN CAST('NaN' AS DOUBLE) ELSE (r.hp - s.m_hp) / s.s_hp END AS hp,
       CASE WHEN s.s_rpm = 0 THEN CAST('NaN' AS DOUBLE) ELSE (r.rpm - s.m_rpm) / s.s_rpm END AS rpm,
       CASE WHEN s.s_mpg = 0 THEN CAST('NaN' AS DOUBLE) ELSE (r.mpg - s.m_mpg) / s.s_mpg END AS mpg
FROM records r CROSS JOIN stats s
