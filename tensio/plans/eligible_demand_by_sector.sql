-- Distinct students with an eligible social tier per (year, sector).
SELECT year, sector, count(DISTINCT student)::BIGINT AS demand_elig
FROM allocation_facts
WHERE sector IS NOT NULL AND student IS NOT NULL
  AND tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')
GROUP BY year, sector
