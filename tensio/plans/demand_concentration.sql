-- Sector share of demand relative to the mean share over all years and sectors.
WITH d AS (
    SELECT year, sector, count(DISTINCT student) AS demand
    FROM allocation_facts WHERE sector IS NOT NULL AND student IS NOT NULL
    GROUP BY year, sector
), s AS (
    SELECT year, sector,
           round(CAST(demand::DOUBLE / NULLIF(sum(demand) OVER (PARTITION BY year), 0)
                      * (1 + 1e-12) AS DECIMAL(38, 13)), 4)::DOUBLE AS demand_share
    FROM d
)
SELECT year, sector, demand_share,
       round(CAST(demand_share / NULLIF(avg(demand_share) OVER (), 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS concentration,
       round(CAST(demand_share * 100 * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS concentration_pct
FROM s
