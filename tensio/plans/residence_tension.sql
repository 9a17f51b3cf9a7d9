-- Students over places and round-4 students over places, per residence and year.
WITH base AS (
    SELECT * FROM allocation_facts
    WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL
), d AS (
    SELECT year, sector, residence, count(DISTINCT student) AS demand
    FROM base WHERE student IS NOT NULL GROUP BY year, sector, residence
), r4 AS (
    SELECT year, sector, residence, count(DISTINCT student) AS demand_round4
    FROM base WHERE student IS NOT NULL AND round_label = 'Tour 4'
    GROUP BY year, sector, residence
), p AS (
    SELECT year, sector, residence, coalesce(sum(places_total), 0) AS places
    FROM (SELECT DISTINCT year, sector, residence, places_total FROM base)
    GROUP BY year, sector, residence
)
SELECT d.year, d.sector, d.residence, p.places::DOUBLE AS places, d.demand::BIGINT AS demand,
       r4.demand_round4::BIGINT AS demand_round4,
       round(CAST(d.demand::DOUBLE / NULLIF(p.places, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension,
       round(CAST(r4.demand_round4::DOUBLE / NULLIF(p.places, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE
           AS tension_min
FROM d
LEFT JOIN p USING (year, sector, residence)
LEFT JOIN r4 USING (year, sector, residence)
