-- Distinct requesting students per (year, sector, residence).
SELECT year, sector, residence, count(DISTINCT student)::BIGINT AS demand
FROM allocation_facts
WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL AND student IS NOT NULL
GROUP BY year, sector, residence
