-- Residence table of every year: one row per (year, sector, residence), all non-null,
-- with a non-null places total; complementary places = the value of the residence's
-- first fact row (smallest fact_id) with a non-null one; last-round demand = students
-- with a 'Tour 4' row; renewals and stock over rows with a stock value.
WITH rows AS (
    SELECT * FROM allocation_facts
    WHERE year IS NOT NULL AND sector IS NOT NULL AND residence IS NOT NULL
), places AS (
    SELECT year, sector, residence, sum(places_total)::DOUBLE AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM rows WHERE places_total IS NOT NULL)
    GROUP BY year, sector, residence
), compl AS (
    SELECT year, sector, residence,
           arg_min(places_compl, fact_id)::DOUBLE AS places_compl
    FROM rows WHERE places_compl IS NOT NULL
    GROUP BY year, sector, residence
), demand AS (
    SELECT year, sector, residence, count(DISTINCT student) AS demand
    FROM rows WHERE student IS NOT NULL
    GROUP BY year, sector, residence
), round4 AS (
    SELECT year, sector, residence, count(DISTINCT student) AS demand_last
    FROM rows WHERE student IS NOT NULL AND round_label = 'Tour 4'
    GROUP BY year, sector, residence
), stock AS (
    SELECT year, sector, residence, sum(housing_units)::DOUBLE AS housing_total
    FROM (SELECT DISTINCT year, sector, residence, housing_units
          FROM rows WHERE housing_units IS NOT NULL)
    GROUP BY year, sector, residence
), renewals AS (
    SELECT year, sector, residence,
           coalesce(sum(renewals_confirmed), 0)::DOUBLE AS renewals_confirmed
    FROM (SELECT DISTINCT year, sector, residence, renewals_confirmed, housing_units
          FROM rows WHERE housing_units IS NOT NULL)
    GROUP BY year, sector, residence
)
SELECT p.year, p.sector, p.residence, p.places_offered, c.places_compl,
       round(CAST(c.places_compl / NULLIF(p.places_offered, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_unreserved,
       d.demand::BIGINT AS demand,
       r4.demand_last::BIGINT AS demand_last,
       round(CAST(d.demand::DOUBLE / NULLIF(p.places_offered, 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension,
       round(CAST(r4.demand_last::DOUBLE / NULLIF(p.places_offered, 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_min,
       rn.renewals_confirmed,
       round(CAST(rn.renewals_confirmed / NULLIF(s.housing_total, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_of_stock
FROM places p
LEFT JOIN demand d
  ON p.year = d.year AND p.sector = d.sector AND p.residence = d.residence
LEFT JOIN round4 r4
  ON p.year = r4.year AND p.sector = r4.sector AND p.residence = r4.residence
LEFT JOIN renewals rn
  ON p.year = rn.year AND p.sector = rn.sector AND p.residence = rn.residence
LEFT JOIN stock s
  ON p.year = s.year AND p.sector = s.sector AND p.residence = s.residence
LEFT JOIN compl c
  ON p.year = c.year AND p.sector = c.sector AND p.residence = c.residence
