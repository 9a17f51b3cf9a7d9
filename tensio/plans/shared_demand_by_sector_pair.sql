-- Students who request in two sectors in one year, per pair of sectors.
WITH s AS (
    SELECT DISTINCT year, sector, student FROM allocation_facts
    WHERE sector IS NOT NULL AND student IS NOT NULL
)
SELECT a.year, a.sector AS sector_a, b.sector AS sector_b, count(*)::BIGINT AS students
FROM s a JOIN s b ON a.year IS NOT DISTINCT FROM b.year AND a.student = b.student AND a.sector < b.sector
GROUP BY a.year, a.sector, b.sector
