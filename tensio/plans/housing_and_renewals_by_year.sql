-- Housing stock, confirmed renewals and renewals as percent of stock, per year.
WITH st AS (
    SELECT year, coalesce(sum(housing_units), 0) AS housing_total
    FROM (SELECT DISTINCT year, sector, residence, housing_units FROM allocation_facts)
    GROUP BY year
), ren AS (
    SELECT year, coalesce(sum(renewals_confirmed), 0) AS renewals_confirmed
    FROM (SELECT DISTINCT year, sector, residence, renewals_confirmed, housing_units
          FROM allocation_facts)
    GROUP BY year
)
SELECT st.year, st.housing_total::DOUBLE AS housing_total,
       ren.renewals_confirmed::DOUBLE AS renewals_confirmed,
       round(CAST(ren.renewals_confirmed::DOUBLE / NULLIF(st.housing_total, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_of_stock
FROM st LEFT JOIN ren ON st.year IS NOT DISTINCT FROM ren.year
