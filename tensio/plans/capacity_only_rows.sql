-- Stock residence-years without request rows, shaped as capacity-only fact rows.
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
), sk AS (
    SELECT residence AS raw_name, year,
           coalesce(sum(housing_units), 0)::DOUBLE AS housing_units,
           coalesce(sum(studio_units), 0)::DOUBLE AS studio_units,
           coalesce(sum(shared_units), 0)::DOUBLE AS shared_units,
           coalesce(sum(adapted_units), 0)::DOUBLE AS adapted_units
    FROM stock_rows
    WHERE residence IS NOT NULL AND housing_units IS NOT NULL AND residence <> 'TOTAL'
    GROUP BY residence, year
), stock AS (
    SELECT raw_name, year, coalesce((SELECT min(CASE WHEN a.kind = 'Cite' THEN 'Cité ' ELSE 'Résidence ' END || a.base_name)
                     FROM site_aliases a WHERE a.alias = sk.raw_name), 'Résidence ' || sk.raw_name) AS residence,
           housing_units, studio_units, shared_units, adapted_units
    FROM sk
), dim AS (SELECT DISTINCT residence, sector FROM rec),
keys AS (
    SELECT DISTINCT
           trim(regexp_replace(regexp_replace(residence, '[\r\n]', ' ', 'g'), '\s+', ' ', 'g'))
               AS residence,
           year, housing_units
    FROM stock
), missing AS (
    SELECT * FROM keys k
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.residence = k.residence
                                        AND w.year IS NOT DISTINCT FROM k.year)
), one AS (
    SELECT residence, CASE WHEN count(*) = 1 THEN min(sector) END AS sector
    FROM dim GROUP BY residence
)
SELECT missing.residence, missing.year, missing.housing_units, one.sector
FROM missing LEFT JOIN one ON missing.residence = one.residence
