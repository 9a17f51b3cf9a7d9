-- Where else the applicants of each closed residence-year asked for a room that year.
WITH f AS (
    SELECT last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence, year, student
    FROM request_rows
), a AS (
    SELECT DISTINCT residence, year, student FROM f
    WHERE residence IS NOT NULL AND year IS NOT NULL AND student IS NOT NULL
), p AS (
    SELECT c.residence, c.year, a.student
    FROM (SELECT DISTINCT residence, year FROM site_closures) c JOIN a USING (residence, year)
), o AS (
    SELECT * FROM a WHERE NOT EXISTS (
        SELECT 1 FROM site_closures c WHERE c.residence = a.residence AND c.year = a.year)
)
SELECT p.residence, p.year, o.residence AS other_residence, count(*)::BIGINT AS students
FROM p JOIN o USING (year, student) GROUP BY ALL
UNION ALL
SELECT c.residence, c.year, NULL, count(p.student)::BIGINT
FROM (SELECT DISTINCT residence, year FROM site_closures) c
LEFT JOIN (SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM o WHERE o.year = p.year AND o.student = p.student)) p USING (residence, year)
GROUP BY ALL
