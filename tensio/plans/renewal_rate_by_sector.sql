-- Confirmed renewals per (year, sector) and their percent of the housing stock.
WITH ren AS (
    SELECT year, sector, coalesce(sum(renewals_confirmed), 0) AS renewals_confirmed
    FROM (SELECT DISTINCT year, sector, residence, renewals_confirmed, housing_units
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), st AS (
    SELECT year, sector, coalesce(sum(housing_units), 0) AS housing_total
    FROM (SELECT DISTINCT year, sector, residence, housing_units
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
)
SELECT ren.year, ren.sector, ren.renewals_confirmed::DOUBLE AS renewals_confirmed,
       st.housing_total::DOUBLE AS housing_total,
       round(CAST(ren.renewals_confirmed::DOUBLE / NULLIF(st.housing_total, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_of_stock
FROM ren LEFT JOIN st
  ON ren.year IS NOT DISTINCT FROM st.year AND ren.sector = st.sector
