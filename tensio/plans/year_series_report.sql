-- Trend-chart dataset over every sector: the four yearly series, the eligible last-round
-- demand, both pressures and their rescaling onto the axis of the count series.
WITH d AS (
    SELECT year, count(*) AS v
    FROM (SELECT DISTINCT year, sector, student FROM allocation_facts
          WHERE sector IS NOT NULL AND student IS NOT NULL)
    GROUP BY year
), r AS (
    SELECT year, sector, student, tier,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts WHERE student IS NOT NULL
), k AS (SELECT * FROM r WHERE rn IS NOT NULL),
m AS (SELECT year, sector, max(rn) AS mx FROM k GROUP BY year, sector),
ls AS (
    SELECT k.year, k.sector, count(DISTINCT k.student) AS n
    FROM k JOIN m ON k.year IS NOT DISTINCT FROM m.year
                 AND k.sector IS NOT DISTINCT FROM m.sector AND k.rn = m.mx
    GROUP BY k.year, k.sector
), l AS (SELECT year, sum(n) AS v FROM ls GROUP BY year),
e AS (SELECT * FROM k WHERE tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')),
em AS (SELECT year, student, max(rn) AS mx FROM e GROUP BY year, student),
le AS (
    SELECT year, count(*) AS v
    FROM (SELECT DISTINCT e.year, e.student, e.sector
          FROM e JOIN em ON e.year IS NOT DISTINCT FROM em.year AND e.student = em.student
                        AND e.rn = em.mx)
    GROUP BY year
), p AS (
    SELECT year, coalesce(sum(places_total), 0) AS v
    FROM (SELECT year, places_total,
                 row_number() OVER (PARTITION BY year, sector, residence ORDER BY fact_id) AS rk
          FROM allocation_facts WHERE sector IS NOT NULL AND places_total IS NOT NULL)
    WHERE rk = 1 GROUP BY year
), c AS (
    SELECT year, coalesce(sum(places_compl), 0) AS v
    FROM (SELECT DISTINCT year, sector, residence, places_compl
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year
), years AS (
    SELECT year FROM d UNION SELECT year FROM l UNION SELECT year FROM p UNION SELECT year FROM c
), w AS (
    SELECT y.year, d.v::DOUBLE AS demand, l.v::DOUBLE AS demand_last,
           p.v::DOUBLE AS places_offered, c.v::DOUBLE AS places_compl, le.v AS dle
    FROM years y
    LEFT JOIN d ON d.year = y.year LEFT JOIN l ON l.year = y.year
    LEFT JOIN p ON p.year = y.year LEFT JOIN c ON c.year = y.year
    LEFT JOIN le ON le.year = y.year
    WHERE y.year IS NOT NULL
), t AS (
    SELECT *,
           round(CAST(demand / NULLIF(places_offered, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tg,
           round(CAST((dle + places_offered - places_compl) / NULLIF(places_offered, 0)
                      * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS ta
    FROM w
), mx AS (
    SELECT max(greatest(demand, demand_last, places_offered, places_compl)) AS max_y,
           max(greatest(tg, ta)) AS max_t
    FROM t
)
SELECT year, places_offered, demand, places_compl, dle::BIGINT AS demand_last_elig,
       demand_last, ta AS tension_adj, tg AS tension_gross,
       tg * max_y / NULLIF(max_t, 0) AS scaled_gross,
       ta * max_y / NULLIF(max_t, 0) AS scaled_adj
FROM t, mx
