-- Percent of offered places left for the complementary phase, per (year, sector).
WITH p AS (
    SELECT year, sector, coalesce(sum(places_total), 0) AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), c AS (
    SELECT year, sector,
           sum(places_compl) AS places_compl
    FROM (SELECT DISTINCT year, sector, places_compl
          FROM allocation_facts WHERE sector IS NOT NULL AND places_compl IS NOT NULL)
    GROUP BY year, sector
)
SELECT p.year, p.sector, c.places_compl::DOUBLE AS places_compl,
       p.places_offered::DOUBLE AS places_offered,
       round(CAST(c.places_compl / NULLIF(p.places_offered, 0) * 100 * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE
           AS pct_unreserved
FROM p LEFT JOIN c ON p.year IS NOT DISTINCT FROM c.year AND p.sector = c.sector
