-- Complementary places per (year, sector): sum of the distinct non-null values, residence ignored.
SELECT year, sector,
       sum(places_compl)::DOUBLE AS places_compl
FROM (SELECT DISTINCT year, sector, places_compl
      FROM allocation_facts WHERE sector IS NOT NULL AND places_compl IS NOT NULL)
GROUP BY year, sector
