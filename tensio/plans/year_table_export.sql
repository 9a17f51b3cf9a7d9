-- Yearly table over every sector as exported for download: the yearly table, except
-- that the adjusted pressure takes the last-round demand of every tier (the table's
-- own demand_last column) instead of each student's own last eligible round.
WITH rows AS (
    SELECT * FROM allocation_facts WHERE year IS NOT NULL AND residence IS NOT NULL
), places AS (
    SELECT year, sum(p)::DOUBLE AS places_offered
    FROM (SELECT year, sector, residence, arg_min(places_total, fact_id) AS p
          FROM rows WHERE sector IS NOT NULL AND places_total IS NOT NULL
          GROUP BY year, sector, residence)
    GROUP BY year
), compl AS (
    SELECT year, sum(c)::DOUBLE AS places_compl
    FROM (SELECT year, residence, arg_min(places_compl, fact_id) AS c
          FROM rows WHERE sector IS NOT NULL AND places_compl IS NOT NULL
          GROUP BY year, residence)
    GROUP BY year
), stock AS (
    SELECT year, sum(housing_units) AS housing_total
    FROM (SELECT DISTINCT year, sector, residence, housing_units
          FROM rows WHERE sector IS NOT NULL AND housing_units IS NOT NULL)
    GROUP BY year
), renewals AS (
    SELECT year, coalesce(sum(renewals_confirmed), 0) AS renewals_confirmed
    FROM (SELECT DISTINCT year, sector, residence, renewals_confirmed, housing_units
          FROM rows WHERE sector IS NOT NULL AND housing_units IS NOT NULL)
    GROUP BY year
), demand AS (
    SELECT year, count(*) AS demand
    FROM (SELECT DISTINCT year, sector, student FROM allocation_facts
          WHERE sector IS NOT NULL AND student IS NOT NULL)
    GROUP BY year
), rounds AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL
), last_all AS (
    SELECT year, sum(n) AS demand_last
    FROM (SELECT k.year, k.sector, count(DISTINCT k.student) AS n
          FROM rounds k
          JOIN (SELECT year, sector, max(rn) AS mx FROM rounds GROUP BY year, sector) m
            ON k.year IS NOT DISTINCT FROM m.year AND k.sector IS NOT DISTINCT FROM m.sector
           AND k.rn = m.mx
          GROUP BY k.year, k.sector)
    GROUP BY year
), t AS (
    SELECT p.year, s.housing_total, p.places_offered, c.places_compl, d.demand,
           la.demand_last, r.renewals_confirmed
    FROM places p
    LEFT JOIN stock s ON p.year = s.year
    LEFT JOIN renewals r ON p.year = r.year
    LEFT JOIN demand d ON p.year = d.year
    LEFT JOIN last_all la ON p.year = la.year
    LEFT JOIN compl c ON p.year = c.year
)
SELECT year, housing_total::DOUBLE AS housing_total, places_offered, places_compl,
       round(CAST(places_compl / NULLIF(places_offered, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_unreserved,
       demand::BIGINT AS demand,
       demand_last::BIGINT AS demand_last,
       round(CAST(demand::DOUBLE / NULLIF(places_offered, 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_gross,
       round(CAST((demand_last + places_offered - places_compl) / NULLIF(places_offered, 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_adj,
       round(CAST((places_offered / NULLIF(lag(places_offered) OVER (ORDER BY year), 0) - 1)
                  * 100 * (1 + 1e-12) AS DECIMAL(38, 13)), 1)::DOUBLE AS yoy_places_pct,
       round(CAST((demand::DOUBLE / NULLIF(lag(demand) OVER (ORDER BY year), 0) - 1) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 1)::DOUBLE AS yoy_demand_pct,
       renewals_confirmed::DOUBLE AS renewals_confirmed,
       round(CAST(renewals_confirmed::DOUBLE / NULLIF(housing_total, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_of_stock
FROM t
