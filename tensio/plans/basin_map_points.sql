-- Basin map points of every year: the two points per (year, sector) (gross pressure at the
-- centroid, adjusted pressure offset), each with the basin of its sector.
WITH d AS (
    SELECT year, sector, count(DISTINCT student) AS demand
    FROM allocation_facts WHERE sector IS NOT NULL AND student IS NOT NULL
    GROUP BY year, sector
), e AS (
    SELECT year, sector, student,
           TRY_CAST(regexp_replace(round_label, '\D', '', 'g') AS INTEGER) AS rn
    FROM allocation_facts
    WHERE student IS NOT NULL AND tier IS NOT NULL AND tier NOT IN ('', 'Hors Barème')
), e2 AS (SELECT * FROM e WHERE rn IS NOT NULL),
em AS (SELECT year, sector, max(rn) AS mx FROM e2 GROUP BY year, sector),
le AS (
    SELECT e2.year, e2.sector, count(DISTINCT e2.student) AS dle
    FROM e2 JOIN em ON e2.year IS NOT DISTINCT FROM em.year
                   AND e2.sector IS NOT DISTINCT FROM em.sector AND e2.rn = em.mx
    GROUP BY e2.year, e2.sector
), p AS (
    SELECT year, sector, coalesce(sum(places_total), 0) AS po
    FROM (SELECT DISTINCT year, sector, residence, places_total
          FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), c AS (
    SELECT year, sector, sum(places_compl) AS pc
    FROM (SELECT DISTINCT year, sector, places_compl FROM allocation_facts WHERE sector IS NOT NULL)
    GROUP BY year, sector
), g AS (
    SELECT year, sector, avg(lat) AS lat, avg(lon) AS lon
    FROM allocation_facts WHERE sector IS NOT NULL GROUP BY year, sector
), t AS (
    SELECT d.year, d.sector, g.lat, g.lon,
           round(CAST(d.demand::DOUBLE / NULLIF(p.po, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS tg,
           round(CAST((le.dle + p.po - c.pc) / NULLIF(p.po, 0) * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS ta
    FROM d
    LEFT JOIN le ON d.year IS NOT DISTINCT FROM le.year AND d.sector IS NOT DISTINCT FROM le.sector
    LEFT JOIN p ON d.year IS NOT DISTINCT FROM p.year AND d.sector IS NOT DISTINCT FROM p.sector
    LEFT JOIN c ON d.year IS NOT DISTINCT FROM c.year AND d.sector IS NOT DISTINCT FROM c.sector
    LEFT JOIN g ON d.year IS NOT DISTINCT FROM g.year AND d.sector IS NOT DISTINCT FROM g.sector
), b AS (
    SELECT *,
           CASE WHEN tg < 1 THEN '≤1' WHEN tg < 5 THEN '1 à 4' WHEN tg < 8 THEN '5 à 7'
                WHEN tg < 10 THEN '8 à 9' WHEN tg < 'infinity'::DOUBLE THEN '>10' END AS bg,
           CASE WHEN tg < 1 THEN 2 WHEN tg < 5 THEN 4 WHEN tg < 8 THEN 8
                WHEN tg < 10 THEN 12 WHEN tg < 'infinity'::DOUBLE THEN 16 END AS sg,
           CASE WHEN ta < 1 THEN '≤1' WHEN ta < 5 THEN '1 à 4' WHEN ta < 8 THEN '5 à 7'
                WHEN ta < 10 THEN '8 à 9' WHEN ta < 'infinity'::DOUBLE THEN '>10' END AS ba,
           CASE WHEN ta < 1 THEN 2 WHEN ta < 5 THEN 4 WHEN ta < 8 THEN 8
                WHEN ta < 10 THEN 12 WHEN ta < 'infinity'::DOUBLE THEN 16 END AS sa
    FROM t
    WHERE lat IS NOT NULL AND lon IS NOT NULL
), k AS (
    SELECT * FROM b WHERE year IS NOT NULL
), pts AS (
    SELECT year, sector, 'Brute' AS type, lat, lon, tg AS tension, bg AS band, sg::INTEGER AS size,
           sector || chr(10) || CAST(tg AS VARCHAR) AS label
    FROM k
    UNION ALL
    SELECT year, sector, 'Réajustée' AS type,
           lat - 0.002 * (sg + sa) / 2 AS lat,
           lon + 0.002 * (sg + sa) / (2 * cos(radians(lat))) AS lon,
           ta AS tension, ba AS band, sa::INTEGER AS size,
           sector || chr(10) || CAST(ta AS VARCHAR) AS label
    FROM k
)
SELECT r.basin, pts.year, pts.sector, pts.type, pts.lat, pts.lon, pts.tension, pts.band,
       pts.size, pts.label
FROM pts JOIN sector_ref r ON pts.sector = r.sector
WHERE pts.band IS NOT NULL
