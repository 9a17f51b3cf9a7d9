-- Residences with two or more (residence, sector) rows in the dimension.
WITH f AS (
    SELECT row_no,
           last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence,
           year, sector, round_label, student, tier
    FROM request_rows
), w AS (
    SELECT f.* FROM f
    WHERE f.residence IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM site_closures c
                      WHERE c.residence = f.residence AND c.year = f.year)
), s1 AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 1 AND r.residence = w.residence), w.sector) AS sector
    FROM w
), s2 AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 2 AND r.residence = s1.residence), s1.sector) AS sector
    FROM s1
), rec AS (
    SELECT row_no, residence, year, round_label, student, tier,
           coalesce((SELECT min(r.sector) FROM sector_rules r
                     WHERE r.rule_pass = 3 AND r.old_sector = s2.sector), s2.sector) AS sector
    FROM s2
), dim AS (SELECT DISTINCT residence, sector FROM rec)
SELECT residence, count(*)::BIGINT AS n_sectors FROM dim GROUP BY residence HAVING count(*) >= 2
