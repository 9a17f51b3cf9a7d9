-- Places offered per (year, sector), each residence's total counted once.
SELECT year, sector, coalesce(sum(places_total), 0)::DOUBLE AS places_offered
FROM (SELECT DISTINCT year, sector, residence, places_total
      FROM allocation_facts WHERE sector IS NOT NULL)
GROUP BY year, sector
