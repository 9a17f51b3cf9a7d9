-- Yearly chart series in long form: demand, last-round demand, places, complementary places.
WITH d AS (
    SELECT year, count(*) AS v
    FROM (SELECT DISTINCT year, sector, student FROM allocation_facts
          WHERE sector IS NOT NULL AND student IS NOT NULL)
    GROUP BY year
), r AS (
    SELECT year, sector, student,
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
p AS (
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
)
SELECT y.year, t.type,
       CASE t.type WHEN 'demand' THEN d.v WHEN 'demand_last' THEN l.v
                   WHEN 'places_offered' THEN p.v ELSE c.v END::DOUBLE AS value
FROM years y
CROSS JOIN (VALUES ('demand'), ('demand_last'), ('places_offered'), ('places_compl')) t(type)
LEFT JOIN d ON d.year = y.year
LEFT JOIN l ON l.year = y.year
LEFT JOIN p ON p.year = y.year
LEFT JOIN c ON c.year = y.year
WHERE y.year IS NOT NULL
