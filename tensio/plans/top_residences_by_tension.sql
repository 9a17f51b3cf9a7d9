-- The ten residences with the highest pressure per year (null last; ties by sector, residence).
WITH base AS (
    SELECT * FROM allocation_facts
    WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL
), d AS (
    SELECT year, sector, residence, count(DISTINCT student) AS demand
    FROM base WHERE student IS NOT NULL GROUP BY year, sector, residence
), p AS (
    SELECT year, sector, residence, coalesce(sum(places_total), 0) AS places
    FROM (SELECT DISTINCT year, sector, residence, places_total FROM base)
    GROUP BY year, sector, residence
), t AS (
    SELECT d.year, d.sector, d.residence, p.places, d.demand,
           round(CAST(d.demand::DOUBLE / NULLIF(p.places, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE
               AS tension
    FROM d LEFT JOIN p USING (year, sector, residence)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year
                                 ORDER BY tension DESC NULLS LAST, sector, residence) AS rk
    FROM t
)
SELECT year, rk::INTEGER AS rank, sector, residence, places::DOUBLE AS places,
       demand::BIGINT AS demand, tension
FROM r WHERE rk <= 10
