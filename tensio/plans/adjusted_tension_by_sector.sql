-- (Last-round eligible demand + places offered - complementary places) / places offered.
WITH d AS (
    SELECT DISTINCT year, sector FROM allocation_facts
    WHERE sector IS NOT NULL AND student IS NOT NULL
), e AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL AND tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')
), e2 AS (
    SELECT * FROM e WHERE rn IS NOT NULL
), em AS (
    SELECT year, sector, max(rn) AS mx FROM e2 GROUP BY year, sector
), le AS (
    SELECT e2.year, e2.sector, count(DISTINCT e2.student) AS demand_last_elig
    FROM e2 JOIN em ON e2.year IS NOT DISTINCT FROM em.year
                   AND e2.sector IS NOT DISTINCT FROM em.sector AND e2.rn = em.mx
    GROUP BY e2.year, e2.sector
), p AS (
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
SELECT d.year, d.sector, le.demand_last_elig::BIGINT AS demand_last_elig,
       p.places_offered::DOUBLE AS places_offered, c.places_compl::DOUBLE AS places_compl,
       round(CAST((le.demand_last_elig + p.places_offered - c.places_compl)
                  / NULLIF(p.places_offered, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_adj
FROM d
LEFT JOIN le ON d.year IS NOT DISTINCT FROM le.year AND d.sector IS NOT DISTINCT FROM le.sector
LEFT JOIN p ON d.year IS NOT DISTINCT FROM p.year AND d.sector IS NOT DISTINCT FROM p.sector
LEFT JOIN c ON d.year IS NOT DISTINCT FROM c.year AND d.sector IS NOT DISTINCT FROM c.sector
