-- Complementary places per year, one value per residence from its first fact row.
SELECT year, coalesce(sum(places_compl), 0)::DOUBLE AS places_compl
FROM (SELECT year, places_compl,
             row_number() OVER (PARTITION BY year, residence ORDER BY fact_id) AS rk
      FROM allocation_facts WHERE sector IS NOT NULL)
WHERE rk = 1
GROUP BY year
