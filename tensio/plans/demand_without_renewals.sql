-- Demand and pressure per (year, sector) without students who keep a room by a confirmed renewal.
WITH s AS (
    SELECT DISTINCT year, sector, student FROM allocation_facts
    WHERE sector IS NOT NULL AND student IS NOT NULL
), d AS (
    SELECT year, sector, count(*) AS demand,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM renewal_rows r
               WHERE r.student = s.student AND r.status = 'Confirmée'
                 AND r.residence IS NOT NULL AND r.residence <> 'TOTAL'
                 AND TRY_CAST(TRY_CAST(trim(r.year) AS DOUBLE) AS INTEGER) = s.year)) AS renewed
    FROM s GROUP BY year, sector
), p AS (
    SELECT year, sector, coalesce(sum(places_total), 0) AS places_offered
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
)
SELECT d.year, d.sector, d.demand::BIGINT AS demand, d.renewed::BIGINT AS demand_renewed,
       (d.demand - d.renewed)::BIGINT AS demand_open, p.places_offered::DOUBLE AS places_offered,
       round(CAST((d.demand - d.renewed)::DOUBLE / NULLIF(p.places_offered, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE
           AS tension_open
FROM d LEFT JOIN p ON d.year IS NOT DISTINCT FROM p.year AND d.sector = p.sector
