-- Rows of the raw exports that a season run would drop or can't place, with the first reason that applies.
WITH f AS (
    SELECT row_no, year, sector, last_value(residence IGNORE NULLS) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence
    FROM request_rows
), w AS (
    SELECT *, EXISTS (SELECT 1 FROM site_closures c WHERE c.residence = f.residence AND c.year = f.year) AS closed FROM f
), s1 AS (
    SELECT * REPLACE (coalesce((SELECT min(r.sector) FROM sector_rules r
                                WHERE r.rule_pass = 1 AND r.residence = w.residence), sector) AS sector) FROM w
), s2 AS (
    SELECT * REPLACE (coalesce((SELECT min(r.sector) FROM sector_rules r
                                WHERE r.rule_pass = 2 AND r.residence = s1.residence), sector) AS sector) FROM s1
), s3 AS (
    SELECT * REPLACE (coalesce((SELECT min(r.sector) FROM sector_rules r
                                WHERE r.rule_pass = 3 AND r.old_sector = s2.sector), sector) AS sector) FROM s2
), c AS (
    SELECT row_no, last_value(residence IGNORE NULLS) OVER (PARTITION BY sheet_year
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residence
    FROM capacity_rows
), all_rows AS (
    SELECT 'request_rows' AS source, row_no,
           CASE WHEN residence IS NULL THEN 'no_residence' WHEN closed THEN 'closed' WHEN year IS NULL THEN 'no_year'
                WHEN sector IS NULL OR sector NOT IN (SELECT sector FROM sector_ref) THEN 'unknown_sector' END AS reason
    FROM s3
    UNION ALL
    SELECT 'capacity_rows', row_no, CASE WHEN residence IS NULL THEN 'no_residence'
                WHEN residence NOT IN (SELECT alias FROM site_aliases) THEN 'unknown_residence' END
    FROM c WHERE residence IS DISTINCT FROM 'TOTAL'
    UNION ALL
    SELECT 'stock_rows', row_no, CASE WHEN residence IS NULL THEN 'no_residence' WHEN year IS NULL THEN 'no_year'
                WHEN housing_units IS NULL THEN 'no_units'
                WHEN residence NOT IN (SELECT alias FROM site_aliases) THEN 'unknown_residence' END
    FROM stock_rows WHERE residence IS DISTINCT FROM 'TOTAL'
    UNION ALL
    SELECT 'renewal_rows', row_no, CASE WHEN residence IS NULL THEN 'no_residence'
                WHEN TRY_CAST(TRY_CAST(trim(year) AS DOUBLE) AS INTEGER) IS NULL THEN 'no_year'
                WHEN residence NOT IN (SELECT residence FROM w WHERE residence IS NOT NULL AND NOT closed) THEN 'unknown_residence' END
    FROM renewal_rows WHERE residence IS DISTINCT FROM 'TOTAL'
)
SELECT source, row_no, reason FROM all_rows WHERE reason IS NOT NULL
