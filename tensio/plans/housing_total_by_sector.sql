-- Housing stock per (year, sector), each residence's stock value counted once.
SELECT year, sector, coalesce(sum(housing_units), 0)::DOUBLE AS housing_total
FROM (SELECT DISTINCT year, sector, residence, housing_units
      FROM allocation_facts WHERE sector IS NOT NULL)
GROUP BY year, sector
