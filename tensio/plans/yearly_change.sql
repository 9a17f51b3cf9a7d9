-- Year-over-year percent change of demand and places offered.
WITH d AS (
    SELECT year, count(*) AS demand
    FROM (SELECT DISTINCT year, sector, student FROM allocation_facts
          WHERE sector IS NOT NULL AND student IS NOT NULL AND year IS NOT NULL)
    GROUP BY year
), p AS (
    SELECT year, coalesce(sum(places_total), 0) AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total FROM allocation_facts
          WHERE sector IS NOT NULL AND year IS NOT NULL)
    GROUP BY year
), j AS (
    SELECT coalesce(d.year, p.year) AS year, d.demand, p.places_offered
    FROM d FULL JOIN p ON d.year = p.year
)
SELECT year, demand::BIGINT AS demand, places_offered::DOUBLE AS places_offered,
       round(CAST((demand::DOUBLE / NULLIF(lag(demand) OVER (ORDER BY year), 0) - 1) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 1)::DOUBLE AS yoy_demand_pct,
       round(CAST((places_offered::DOUBLE / NULLIF(lag(places_offered) OVER (ORDER BY year), 0) - 1)
                  * 100 * (1 + 1e-12) AS DECIMAL(38, 13)), 1)::DOUBLE AS yoy_places_pct
FROM j
