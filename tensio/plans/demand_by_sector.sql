-- Distinct requesting students per (year, sector) and share of the year's demand.
WITH d AS (
    SELECT year, sector, count(DISTINCT student) AS demand
    FROM allocation_facts
    WHERE sector IS NOT NULL AND student IS NOT NULL
    GROUP BY year, sector
)
SELECT year, sector, demand::BIGINT AS demand,
       round(CAST(demand::DOUBLE / NULLIF(sum(demand) OVER (PARTITION BY year), 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 4)::DOUBLE AS demand_share
FROM d
