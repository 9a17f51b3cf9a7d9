-- Distinct students with a 'Tour 4' row per (year, sector, residence).
SELECT year, sector, residence, count(DISTINCT student)::BIGINT AS demand_round4
FROM allocation_facts
WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL
  AND student IS NOT NULL AND round_label = 'Tour 4'
GROUP BY year, sector, residence
