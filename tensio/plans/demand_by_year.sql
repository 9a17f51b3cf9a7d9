-- Distinct (sector, student) pairs per year.
SELECT year, count(*)::BIGINT AS demand
FROM (SELECT DISTINCT year, sector, student FROM allocation_facts
      WHERE sector IS NOT NULL AND student IS NOT NULL)
GROUP BY year
