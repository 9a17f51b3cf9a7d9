-- Distinct eligible students in the highest round held among eligible rows, per (year, sector).
WITH k AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL AND tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')
), e AS (
    SELECT * FROM k WHERE rn IS NOT NULL
), m AS (
    SELECT year, sector, max(rn) AS mx FROM e GROUP BY year, sector
)
SELECT e.year, e.sector, count(DISTINCT e.student)::BIGINT AS demand_last_elig
FROM e JOIN m
  ON e.year IS NOT DISTINCT FROM m.year AND e.sector IS NOT DISTINCT FROM m.sector
 AND e.rn = m.mx
GROUP BY e.year, e.sector
