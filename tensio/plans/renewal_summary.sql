-- Renewal requests, confirmed renewals and acceptance percent per residence, year and sector.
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
), dim AS (SELECT DISTINCT residence, sector FROM rec),
rr AS (
    SELECT residence, TRY_CAST(TRY_CAST(trim(year) AS DOUBLE) AS INTEGER) AS year, status
    FROM renewal_rows
    WHERE residence IS NOT NULL AND residence <> 'TOTAL' AND year IS NOT NULL
), ren AS (
    SELECT rr.residence, rr.year, dim.sector,
           count(*)::BIGINT AS renewal_requests,
           count(*) FILTER (WHERE rr.status = 'Confirmée')::BIGINT AS renewals_confirmed
    FROM rr LEFT JOIN dim ON rr.residence = dim.residence
    GROUP BY rr.residence, rr.year, dim.sector
), rs AS (
    SELECT *, round(CAST(renewals_confirmed::DOUBLE / NULLIF(renewal_requests, 0) * 100
                         * (1 + 1e-12) AS DECIMAL(38, 13)), 2)::DOUBLE AS acceptance_pct
    FROM ren
)
SELECT residence, year, sector, renewal_requests, renewals_confirmed, acceptance_pct FROM rs
