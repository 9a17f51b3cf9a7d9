-- Sector table of every year: one row per (year, sector), both non-null, that has a
-- student row with a places total; stock, places, complementary places (distinct
-- non-null values, residence ignored), demand, last-round demand, concentration, both
-- pressures and renewals attached on (year, sector).
WITH base AS (
    SELECT DISTINCT year, sector
    FROM allocation_facts
    WHERE year IS NOT NULL AND sector IS NOT NULL AND student IS NOT NULL
      AND places_total IS NOT NULL
), d AS (
    SELECT year, sector, count(DISTINCT student) AS demand
    FROM allocation_facts
    WHERE sector IS NOT NULL AND student IS NOT NULL
    GROUP BY year, sector
), share AS (
    SELECT year, sector, demand,
           round(CAST(demand::DOUBLE / NULLIF(sum(demand) OVER (PARTITION BY year), 0)
                      * (1 + 1e-12) AS DECIMAL(38, 13)), 4)::DOUBLE AS demand_share
    FROM d
), housing AS (
    SELECT year, sector, coalesce(sum(housing_units), 0)::DOUBLE AS housing_total
    FROM (SELECT DISTINCT year, sector, residence, housing_units
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), places AS (
    SELECT year, sector, coalesce(sum(places_total), 0)::DOUBLE AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), compl AS (
    SELECT year, sector, sum(places_compl)::DOUBLE AS places_compl
    FROM (SELECT DISTINCT year, sector, places_compl
          FROM allocation_facts WHERE sector IS NOT NULL AND places_compl IS NOT NULL)
    GROUP BY year, sector
), rounds AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn,
           tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème') AS elig
    FROM allocation_facts
    WHERE student IS NOT NULL
), last_all AS (
    SELECT k.year, k.sector, count(DISTINCT k.student) AS demand_last
    FROM rounds k
    JOIN (SELECT year, sector, max(rn) AS mx FROM rounds GROUP BY year, sector) m
      ON k.year IS NOT DISTINCT FROM m.year AND k.sector IS NOT DISTINCT FROM m.sector
     AND k.rn = m.mx
    GROUP BY k.year, k.sector
), last_elig AS (
    SELECT k.year, k.sector, count(DISTINCT k.student) AS demand_last_elig
    FROM rounds k
    JOIN (SELECT year, sector, max(rn) AS mx FROM rounds WHERE elig
          GROUP BY year, sector) m
      ON k.year IS NOT DISTINCT FROM m.year AND k.sector IS NOT DISTINCT FROM m.sector
     AND k.rn = m.mx AND k.elig
    GROUP BY k.year, k.sector
), renewals AS (
    SELECT year, sector, coalesce(sum(renewals_confirmed), 0)::DOUBLE AS renewals_confirmed
    FROM (SELECT DISTINCT year, sector, residence, renewals_confirmed, housing_units
          FROM allocation_facts WHERE sector IS NOT NULL AND housing_units IS NOT NULL)
    GROUP BY year, sector
)
SELECT b.year, b.sector, h.housing_total, p.places_offered, c.places_compl,
       round(CAST(c.places_compl / NULLIF(p.places_offered, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_unreserved,
       s.demand::BIGINT AS demand,
       la.demand_last::BIGINT AS demand_last,
       round(CAST(s.demand_share * 100 * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS concentration_pct,
       round(CAST(s.demand::DOUBLE / NULLIF(p.places_offered, 0)
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_gross,
       round(CAST((le.demand_last_elig + p.places_offered - c.places_compl)
                  / NULLIF(p.places_offered, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tension_adj,
       r.renewals_confirmed,
       round(CAST(r.renewals_confirmed / NULLIF(h.housing_total, 0) * 100
                  * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS pct_of_stock
FROM base b
LEFT JOIN share s ON b.year = s.year AND b.sector = s.sector
LEFT JOIN housing h ON b.year = h.year AND b.sector = h.sector
LEFT JOIN places p ON b.year = p.year AND b.sector = p.sector
LEFT JOIN compl c ON b.year = c.year AND b.sector = c.sector
LEFT JOIN last_all la ON b.year = la.year AND b.sector = la.sector
LEFT JOIN last_elig le ON b.year = le.year AND b.sector = le.sector
LEFT JOIN renewals r ON b.year = r.year AND b.sector = r.sector
