-- Distinct students in the highest round held in their (year, sector).
WITH r AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL
), k AS (
    SELECT * FROM r WHERE rn IS NOT NULL
), m AS (
    SELECT year, sector, max(rn) AS mx FROM k GROUP BY year, sector
)
SELECT k.year, k.sector, count(DISTINCT k.student)::BIGINT AS demand_last
FROM k JOIN m
  ON k.year IS NOT DISTINCT FROM m.year AND k.sector IS NOT DISTINCT FROM m.sector
 AND k.rn = m.mx
GROUP BY k.year, k.sector
