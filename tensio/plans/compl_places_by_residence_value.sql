-- Complementary places per year: sum of the distinct values per residence and sector.
SELECT year, coalesce(sum(places_compl), 0)::DOUBLE AS places_compl
FROM (SELECT DISTINCT year, sector, residence, places_compl
      FROM allocation_facts WHERE sector IS NOT NULL)
GROUP BY year
