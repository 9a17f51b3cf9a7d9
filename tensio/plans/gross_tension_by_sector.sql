-- Distinct requesting students over places offered, per (year, sector).
WITH d AS (
    SELECT year, sector, count(DISTINCT student) AS demand
    FROM allocation_facts WHERE sector IS NOT NULL AND student IS NOT NULL
    GROUP BY year, sector
), p AS (
    SELECT year, sector, coalesce(sum(places_total), 0) AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
)
SELECT d.year, d.sector, d.demand::BIGINT AS demand, p.places_offered::DOUBLE AS places_offered,
       round(CAST(d.demand::DOUBLE / NULLIF(p.places_offered, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE
           AS tension_gross
FROM d LEFT JOIN p ON d.year IS NOT DISTINCT FROM p.year AND d.sector IS NOT DISTINCT FROM p.sector
