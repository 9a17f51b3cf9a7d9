-- Places offered per year from the first fact row (smallest fact_id) with a places total
-- of each residence and sector.
SELECT year, coalesce(sum(places_total), 0)::DOUBLE AS places_offered
FROM (SELECT year, places_total,
             row_number() OVER (PARTITION BY year, sector, residence ORDER BY fact_id) AS rk
      FROM allocation_facts WHERE sector IS NOT NULL AND places_total IS NOT NULL)
WHERE rk = 1
GROUP BY year
