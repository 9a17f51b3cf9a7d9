-- Per year, eligible students in their own highest round, each (student, sector) pair once.
WITH e AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL AND tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')
), e2 AS (SELECT * FROM e WHERE rn IS NOT NULL),
m AS (SELECT year, student, max(rn) AS mx FROM e2 GROUP BY year, student),
kept AS (
    SELECT DISTINCT e2.year, e2.student, e2.sector
    FROM e2 JOIN m ON e2.year IS NOT DISTINCT FROM m.year AND e2.student = m.student
                  AND e2.rn = m.mx
)
SELECT year, count(*)::BIGINT AS demand_last_elig FROM kept GROUP BY year
